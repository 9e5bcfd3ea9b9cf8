"""postlake: Spark jobs that turn landed job-board responses and topic messages into tables.

Batch and Structured Streaming jobs extract postings from search-result HTML,
API JSON and RSS, keep the first sighting of each posting, enrich it with
detail, publish it as topic messages, archive raw messages and load them into
a company-partitioned Parquet "bronze" table, plus reporting jobs over all of it.
"""
