"""The bronze table: decoded topic messages, append-only Parquet partitioned by company.

Reads always pass the explicit schema, so partition values keep their text
(``007`` stays a string) and empty or NULL companies read back as NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.operators.wire import DEFAULT_TOPIC, decode, of_topic
from postlake.schemas import BRONZE, POSTING_FIELDS
from postlake.sources import files

BRONZE_COLS = POSTING_FIELDS + ["ingest_ts"]


def clock_now() -> Column:
    """A fixed instant for a whole batch run, so every row carries the same ingest time."""
    return F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp")


def to_bronze_rows(envelopes: DataFrame, clock: Column, topic: str | None = DEFAULT_TOPIC) -> DataFrame:
    """Envelopes of the topic as bronze rows: nine decoded fields and ``ingest_ts``."""
    return decode(of_topic(envelopes, topic)).withColumn("ingest_ts", clock.cast("timestamp"))


def write_bronze(rows: DataFrame, path: str, mode: str = "append") -> None:
    """Append (or replace) bronze rows partitioned by company.

    Rows are clustered by company first so each task writes few partition
    folders; AQE splits a company that holds a large share of the rows.
    """
    rows.hint("rebalance", "company").write.mode(mode).partitionBy("company").parquet(path)


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    """The bronze table with its explicit schema; partition types are never inferred."""
    return spark.read.schema(BRONZE).option("basePath", path).parquet(path).select(*BRONZE_COLS)


def ingest_bronze(
    spark: SparkSession, envelopes: DataFrame, path: str, clock: Column | None = None, topic: str = DEFAULT_TOPIC
) -> DataFrame:
    """Decode, stamp and append the topic to bronze at ``path``; return the table as read back."""
    write_bronze(to_bronze_rows(envelopes, clock if clock is not None else clock_now(), topic), path)
    return read_bronze(spark, path)


def company_posting_totals(bronze: DataFrame) -> DataFrame:
    """Messages and distinct jobs per company of the bronze table (NULL company is one group)."""
    return bronze.groupBy("company").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_distinct("jobId").alias("n_jobs"),
    )


def read_current_bronze(spark: SparkSession, table: str) -> DataFrame:
    """The live version of a versioned bronze table."""
    return read_bronze(spark, files.live_folders(spark, table)[0])


def compact_bronze(spark: SparkSession, source: str, table: str, file_bytes: int = 256 << 20) -> DataFrame:
    """Rewrite the bronze folder ``source`` into fewer files per company, as the live version of ``table``.

    A company gets as many files as its text needs at ``file_bytes`` each, and fewer than it
    had unless that was one.  The text counts as it is before compression, since a task holds
    the rows of a file that way, however small they get on disk.  Readers of ``table`` switch to the new version in one step;
    the old folder stays for readers that are still in it.
    """
    rows = read_bronze_files(spark, source)
    text = F.octet_length(F.concat_ws("", *POSTING_FIELDS)).cast("long")
    held = rows.groupBy("company", "_file").agg(F.sum(text).alias("_bytes")).groupBy("company").agg(
        F.greatest(F.lit(1), F.least(F.count("*") - 1, F.ceil(F.sum("_bytes") / file_bytes))).alias("_n_files")
    )
    # Few companies need more than one file.  Only these are sent to the tasks, so that no task
    # has to gather a whole company for a join.
    several = F.broadcast(held.where("_n_files > 1").withColumnRenamed("company", "_of"))
    rows = rows.join(several, F.col("company").eqNullSafe(F.col("_of")), "left")
    rows = rows.repartition("company", F.pmod(F.xxhash64("_file", "_row"), F.coalesce("_n_files", F.lit(1))))
    folder = files.new_folder(table, "rows")
    rows.select(*BRONZE_COLS).write.partitionBy("company").parquet(folder)
    files.set_live_folders(spark, table, [folder])
    return read_current_bronze(spark, table)


def read_bronze_files(spark: SparkSession, path: str) -> DataFrame:
    """Bronze rows with the file that holds each and the row's place in it."""
    place = {"_file": "_metadata.file_path", "_row": "_metadata.row_index"}
    rows = spark.read.schema(BRONZE).option("basePath", path).parquet(path)
    return rows.select(*BRONZE_COLS, *[F.col(c).alias(name) for name, c in place.items()])
