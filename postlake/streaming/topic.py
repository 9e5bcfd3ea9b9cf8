"""Structured Streaming jobs over the message topic: bronze ingest, quarantine and running counts.

The topic source is Kafka in production (``startingOffsets=earliest``); landed
envelope Parquet folders are read with the file source and the same schema.
Every job is checkpointed: bronze and quarantine are written by one query,
a folder per micro-batch, the archive by Spark's exactly-once file sink; the running
counts keep their per-key state in the state store and never expire it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.functions.times import utc_hour
from postlake.operators.archive import archive_rows
from postlake.operators.bronze import BRONZE_COLS, read_bronze, write_bronze
from postlake.operators.wire import DEFAULT_TOPIC, bad_reason, decode, of_topic
from postlake.schemas import BRONZE, ENVELOPE
from postlake.sources import files
from postlake.streaming.changelog import latest_rows, write_changelog

QUARANTINE = ["topic", "partition", "offset", "timestamp", "key", "value", "reason"]


def topic_stream(
    spark: SparkSession,
    source: str,
    kafka_servers: str | None = None,
    topic: str | None = DEFAULT_TOPIC,
    max_per_trigger: int | None = None,
    glob: str | None = None,
) -> DataFrame:
    """The topic as a stream from its earliest offset.

    With ``kafka_servers`` the Kafka source subscribes to ``topic``
    (``max_per_trigger`` caps offsets per micro-batch); otherwise ``source`` is
    a folder of landed envelope Parquet files (``max_per_trigger`` caps files).
    """
    if kafka_servers:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", kafka_servers)
            .option("subscribe", topic or DEFAULT_TOPIC)
            .option("startingOffsets", "earliest")
        )
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_per_trigger)
        return reader.load().select(*ENVELOPE.fieldNames())
    reader = spark.readStream.schema(ENVELOPE)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_per_trigger)
    return of_topic(reader.parquet(source), topic)


def _finish(writer, once: bool):
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def start_bronze_ingest(stream: DataFrame, bronze_path: str, checkpoint: str, once: bool = True, quarantine_path: str | None = None):
    """Decode, stamp and append to bronze partitioned by company, and set bad messages aside.

    Each micro-batch is read once and written to folders of its own, ``load=<query>-<batch>``, in
    both tables.  One that is run again after a failure replaces them, so neither table
    loses or repeats a message wherever the failure was.  Rows are clustered by company first, for few files.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        # The query's id is kept in the checkpoint: a new checkpoint never replaces an old one's rows.
        query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        batch.persist()
        try:
            rows = decode(batch).withColumn("ingest_ts", F.current_timestamp()).select(*BRONZE_COLS)
            write_bronze(rows, f"{bronze_path}/load={query}-{batch_id}", mode="overwrite")
            if quarantine_path:
                bad = batch.withColumn("reason", bad_reason(F.col("value"))).where(F.col("reason").isNotNull())
                bad.select(*QUARANTINE).write.mode("overwrite").parquet(f"{quarantine_path}/load={query}-{batch_id}")
        finally:
            batch.unpersist()

    return _finish(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(load), once)


def start_archive(stream: DataFrame, path: str, checkpoint: str, once: bool = True):
    """Append every message verbatim to the archive at ``path``, named by the time its micro-batch is taken.

    Spark's file sink and the checkpoint archive each message once over any stops and restarts.
    """
    rows = archive_rows(stream, F.current_timestamp(), topic=None)
    writer = rows.writeStream.format("json").partitionBy("topic", "partition").option("path", path)
    return _finish(writer.option("checkpointLocation", checkpoint), once)


def read_quarantine(spark: SparkSession, side_path: str) -> DataFrame:
    schema = "topic string, partition int, offset long, timestamp timestamp, key binary, value binary, reason string"
    if not files.exists(spark, side_path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(side_path).select(*QUARANTINE)


def read_streamed_bronze(spark: SparkSession, bronze_path: str) -> DataFrame:
    return read_bronze(spark, bronze_path) if files.exists(spark, bronze_path) else spark.createDataFrame([], BRONZE)


# ----------------------------------------------------------------------------- running counts


def start_company_counts(stream: DataFrame, changelog: str, checkpoint: str, once: bool = True):
    """Running per-(company, jobId) message counts; the report folds them per company.

    One stateful aggregation keyed by (company, jobId) gives both measures
    exactly: messages are the sum of the counts, distinct jobs the number of
    keys with a jobId.  State is never expired (no watermark).
    """
    decoded = decode(stream)
    company = F.nullif(F.col("company"), F.lit(""))
    counts = decoded.groupBy(company.alias("company"), "jobId").agg(F.count(F.lit(1)).alias("n"))
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_changelog(changelog))
    )
    return _finish(writer, once)


def company_counts(spark: SparkSession, changelog: str) -> DataFrame:
    rows = latest_rows(spark, changelog, ["company", "jobId"], "company string, jobId string, n long")
    return rows.groupBy("company").agg(
        F.sum("n").cast("long").alias("n_messages"), F.count("jobId").alias("n_jobs")
    )


def start_hourly_counts(stream: DataFrame, changelog: str, checkpoint: str, once: bool = True):
    """Running per-(topic, hour, jobId) counts of messages and bad messages, late ones in their own hour."""
    on_jobs = F.col("topic") == F.lit(DEFAULT_TOPIC)
    decoded = decode(stream, "topic", "timestamp", "value")
    rows = decoded.select(
        "topic",
        utc_hour(F.col("timestamp")).alias("hour"),
        F.when(on_jobs, F.col("jobId")).alias("jobId"),
        (on_jobs & bad_reason(F.col("value")).isNotNull()).cast("long").alias("bad"),
    )
    counts = rows.groupBy("topic", "hour", "jobId").agg(
        F.count(F.lit(1)).alias("n"), F.sum("bad").cast("long").alias("n_bad")
    )
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_changelog(changelog))
    )
    return _finish(writer, once)


def hourly_counts(spark: SparkSession, changelog: str) -> DataFrame:
    schema = "topic string, hour timestamp, jobId string, n long, n_bad long"
    rows = latest_rows(spark, changelog, ["topic", "hour", "jobId"], schema)
    return rows.groupBy("topic", "hour").agg(
        F.sum("n").cast("long").alias("n_messages"),
        F.count("jobId").alias("n_jobs"),
        F.sum("n_bad").cast("long").alias("n_bad"),
    )
