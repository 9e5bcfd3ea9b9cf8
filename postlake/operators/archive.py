"""The raw message archive: every topic message kept verbatim with its position and an archive name."""

from __future__ import annotations

from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.functions.text import utf8_text
from postlake.functions.times import compact_utc
from postlake.operators.wire import DEFAULT_TOPIC, decode, of_topic
from postlake.sources import files

ARCHIVE_COLS = ["archive_name", "topic", "partition", "offset", "payload"]


def archive_name(clock: Column) -> Column:
    """``job_<yyyyMMdd'T'HHmmss'Z'>_<partition>_<offset>.json`` for the consumption instant."""
    return F.format_string("job_%s_%d_%d.json", compact_utc(clock), F.col("partition"), F.col("offset"))


def archive_rows(envelopes: DataFrame, clock: Column, topic: str | None = DEFAULT_TOPIC) -> DataFrame:
    """Messages of the topic with archive name and payload text (invalid UTF-8 as U+FFFD)."""
    return of_topic(envelopes, topic).select(
        archive_name(clock.cast("timestamp")).alias("archive_name"),
        "topic",
        "partition",
        "offset",
        utf8_text(F.col("value")).alias("payload"),
    )


def write_archive(rows: DataFrame, path: str) -> None:
    """Append archive rows as JSON lines, many messages per file, one folder per topic partition."""
    rows.write.mode("append").partitionBy("topic", "partition").json(path)


def read_archive(spark, path: str) -> DataFrame:
    schema = "archive_name string, offset long, payload string, topic string, partition int"
    return spark.read.schema(schema).option("basePath", path).json(path).select(*ARCHIVE_COLS)


def _write_files(folder: str):
    def write(rows):
        store, root = FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        for row in rows:
            target = f"{root}/{row['archive_name']}"
            with store.open_output_stream(f"{target}.part") as out:
                out.write(row["content"].encode())
            store.move(f"{target}.part", target)

    return write


def export_archive_files(rows: DataFrame, folder: str) -> DataFrame:
    """Write each archived message to its own file named ``archive_name`` under ``folder``.

    Content is the decoded message text (a NULL value gives ``''``).  The executors write
    to the storage that Spark means by ``folder``, local or remote, and fail if they can't
    reach it.  Files appear whole; a rerun with the same clock overwrites the same names.
    """
    listed = rows.select("archive_name", F.coalesce(F.col("payload"), F.lit("")).alias("content"))
    listed.foreachPartition(_write_files(files.qualified(rows.sparkSession, folder)))
    return listed


def rebuild_bronze(spark, archive_path: str, target: str, clock: Column | None = None) -> DataFrame:
    """Bronze rebuilt from the archive alone, in the new folder ``target``: each payload decoded as a message value."""
    from postlake.operators import bronze

    rows = decode(read_archive(spark, archive_path), value="payload")
    stamped = rows.withColumn("ingest_ts", (clock if clock is not None else bronze.clock_now()).cast("timestamp"))
    bronze.write_bronze(stamped, target, mode="errorifexists")
    return bronze.read_bronze(spark, target)
