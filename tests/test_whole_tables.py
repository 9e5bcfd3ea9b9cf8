"""Tables of several files, and odd inputs of the parsing rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from postlake.functions import markup, rss
from postlake.functions.text import json_kind
from postlake.operators import reports
from postlake.plans import jobs


@pytest.fixture(scope="module")
def many_files(spark, data_root, tmp_path_factory):
    """The small tables, each written as a folder of three files."""
    folder = str(tmp_path_factory.mktemp("many-files"))
    for table in ("crawls", "search_pages", "api_responses", "detail_pages", "seen_ids", "feeds", "envelopes"):
        spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet").repartition(3).write.parquet(f"{folder}/{table}.parquet")
    return folder


@pytest.mark.parametrize(
    "job", ["stream_company_counts", "stream_hourly_message_counts", "stream_quarantine_bad_messages", "stream_first_seen", "stream_publish_new_postings", "stream_feed_first_seen"]
)
def test_streams_read_tables_of_several_files(spark, data_root, many_files, job):
    one, several = (getattr(jobs, job)(spark, folder) for folder in (f"{data_root}/sf0.001", many_files))
    assert one.count() > 0
    assert sorted(map(repr, several.collect())) == sorted(map(repr, one.collect()))


def test_bronze_stream_reads_tables_of_several_files(spark, many_files):
    assert jobs.stream_bronze_ingest(spark, many_files).count() == jobs.decode_postings(spark, many_files).count() > 0


def test_only_one_json_value_counts(spark):
    want = {
        '{"jobId":"1"}': "object", ' {"a":[1,{"b":"}"}]}\n': "object", '{"jobId":"1"}{"jobId":"2"}': "bad_json", '{"jobId":"1"} x }': "bad_json",
        '{"a":1},{"b":2}': "bad_json", "[1] [2]": "bad_json", "[1]": "not_object", "null": "not_object", '"x"': "not_object", "1 2": "bad_json", "": "bad_json",
    }
    rows = spark.createDataFrame([(text,) for text in want], "text string").select("text", json_kind(F.col("text")).alias("kind"))
    assert {r.text: r.kind for r in rows.collect()} == want


def test_deeply_nested_pages_are_parsed():
    page = "<p>" * 5000 + "<h2>Requirements</h2><p>x</p><ul><li>a<li>b</ul>"
    assert markup.detail_facts(page)["headings"][0]["raw"] == "Requirements"
    flat = markup.detail_facts("<h2>One</h2><h3>Two</h3><ul><li>a</li></ul><h2>Three</h2>")["headings"]
    assert [(h["raw"], h["items"]) for h in flat] == [("One", ["a"]), ("Two", ["a"]), ("Three", None)]


def test_feed_link_is_the_items_own():
    feed = '<rss xmlns:atom="http://www.w3.org/2005/Atom"><channel><item><atom:link href="x"/><link>http://a/1</link></item></channel></rss>'
    assert rss.feed_items(feed)[0]["link"] == "http://a/1"


def test_crawls_without_location_count_their_jobs(spark, data_root):
    crawls = spark.read.parquet(f"{data_root}/sf0.001/crawls.parquet").withColumn("location", F.lit(None).cast("string"))
    pages = spark.read.parquet(f"{data_root}/sf0.001/search_pages.parquet")
    assert reports.crawl_overlap(crawls, pages).agg(F.sum("n_jobs")).first()[0] > 0


def test_scheduled_runs_continue_where_the_last_one_ended(spark, data_root, tmp_path):
    work, tables = str(tmp_path / "work"), f"{data_root}/sf0.001"
    once = jobs.hourly_incremental_run(spark, tables, work).count()
    assert once == jobs.enrich_postings(spark, tables).count() > 0
    assert jobs.hourly_incremental_run(spark, tables, work).count() == once
    assert spark.read.json(f"{work}/archive").count() == spark.read.parquet(f"{work}/bronze").count() == once
