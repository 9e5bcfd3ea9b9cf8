"""Landed input tables, read by name from a folder of Parquet files.

Column selection happens in the operators; the scans below only fix names and
types so that Parquet column pruning and filter pushdown reach the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = ("crawls", "search_pages", "api_responses", "detail_pages", "seen_ids", "feeds", "board_feeds", "envelopes")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landed table.  Timestamps are session-zone (UTC) ``timestamp`` values."""
    df = spark.read.parquet(table_path(folder, name))
    for field in df.schema.fields:
        if field.dataType.typeName() == "timestamp_ntz":
            df = df.withColumn(field.name, F.col(field.name).cast("timestamp"))
    return df


def search_pages(spark, folder):
    return read_table(spark, folder, "search_pages")


def api_responses(spark, folder):
    return read_table(spark, folder, "api_responses")


def detail_pages(spark, folder):
    return read_table(spark, folder, "detail_pages")


def seen_ids(spark, folder):
    return read_table(spark, folder, "seen_ids")


def crawls(spark, folder):
    return read_table(spark, folder, "crawls")


def feeds(spark, folder):
    return read_table(spark, folder, "feeds")


def envelopes(spark, folder):
    return read_table(spark, folder, "envelopes")


def board_feeds(spark, folder):
    return read_table(spark, folder, "board_feeds")
