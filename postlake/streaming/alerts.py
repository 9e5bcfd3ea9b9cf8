"""Job alerts: each posting that matches a search is reported once, as postings arrive on the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.functions import fold
from postlake.operators.search import words
from postlake.operators.wire import decode

KEYS = ["keywords", "location", "jobId"]
ALERTS = "keywords string, location string, jobId string, title string"


def matches(postings: DataFrame, searches: DataFrame) -> DataFrame:
    """Postings with each search they match: all its words in title or skills, its location within theirs.

    A posting meets a search over the search's longest word, not over all pairs.  Searches
    without words are looked up under the empty word, which every posting has.
    """
    asked = searches.select("keywords", F.col("location").alias("_where")).distinct()
    asked = asked.withColumn("_asked", F.array_distinct(words(F.coalesce("keywords", F.lit("")))))
    longest = F.array_max(F.transform("_asked", lambda w: F.struct(F.length(w).alias("n"), w.alias("word"))))["word"]
    asked = asked.withColumn("_word", F.coalesce(longest, F.lit("")))
    held = postings.where(F.col("jobId").isNotNull()).select(
        "jobId",
        "title",
        fold.name_norm(F.col("location")).alias("_location"),
        F.array_distinct(F.array_append(words(F.concat_ws("\n", "title", "skills")), F.lit(""))).alias("_held"),
    )
    met = held.withColumn("_word", F.explode("_held")).join(asked, "_word")
    near = F.col("_where").isNull() | F.col("_location").contains(F.col("_where"))
    met = met.where((F.size(F.array_except("_asked", "_held")) == 0) & near)
    return met.select("keywords", F.col("_where").alias("location"), "jobId", "title")


def start_alerts(stream: DataFrame, searches: DataFrame, path: str, checkpoint: str, once: bool = True):
    """Append every new alert to ``path``.

    The alerts raised are kept in the checkpointed state store and never expire, so neither a
    replay, a later version of the posting nor a restart raises one twice.
    """
    alerts = matches(decode(stream), searches).dropDuplicates(KEYS)
    writer = alerts.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ALERTS).parquet(path)
