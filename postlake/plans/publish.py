"""The scrape-and-publish job over landed crawls, with an offline topic sink and the run ledger.

Order of writes: messages first, ledger second, both keyed by run, so a run
that fails between them is replayed without losing or repeating ids: a
replay compares only with ledger entries of earlier runs and overwrites its
own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from postlake.functions.text import utf8_text
from postlake.operators import cards, detail, feeds, ledger, wire
from postlake.operators.narrow import narrowed
from postlake.schemas import ENVELOPE
from postlake.session import saved
from postlake.sources import files


def new_postings(search_pages: DataFrame, api: DataFrame, pages: DataFrame, seen: DataFrame) -> DataFrame:
    """Enriched postings of first-sighted cards that no ledger row lists."""
    fresh = cards.drop_seen(cards.first_sightings(search_pages), seen)
    return detail.enrich_postings(fresh, api, pages)


def kafka_sink(servers: str, topic: str = "jobs") -> dict[str, str]:
    """Where to send messages: a topic of the given brokers."""
    return {"format": "kafka", "kafka.bootstrap.servers": servers, "topic": topic}


def write_topic(messages: DataFrame, topic_path: str, run_id: int, sink: dict[str, str] | None = None, topic: str = "jobs") -> None:
    """Keep a run's messages as envelope files, and send them to ``sink`` if there is one.

    There is one folder of files per run (replaced on replay); partition is the writing
    task and offsets increase within it, like a keyless producer, whatever number the run has.  The sink gets what the
    files hold, so the run's ids can be recorded from them afterwards.  It is a format that
    Spark can write (``format``, see :func:`kafka_sink`) with its options.  A run that is
    repeated after a failure sends its messages again: delivery is at least once.
    """
    first = next_offset(messages.sparkSession, topic_path, run_id)
    env = messages.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.spark_partition_id().alias("partition"),
        # The lower 33 bits count the rows of the task.
        (F.lit(first).cast("long") + F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    path = f"{topic_path.rstrip('/')}/run_id={run_id}"
    env.write.mode("overwrite").parquet(path)
    if sink:
        kept = messages.sparkSession.read.parquet(path).select("key", "value")
        kept.write.mode("append").options(**sink).format(sink["format"]).save()


def next_offset(spark: SparkSession, topic_path: str, run_id: int) -> int:
    """Where the messages of a run start in every partition: after those of the last earlier run that sent any."""
    runs = [int(name.removeprefix("run_id=")) for name in files.names(spark, topic_path) if name.startswith("run_id=")]
    for run in sorted((r for r in runs if r < run_id), reverse=True):
        last = spark.read.schema(ENVELOPE).parquet(f"{topic_path.rstrip('/')}/run_id={run}").agg(F.max("offset")).first()[0]
        if last is not None:
            return last + 1
    return 0


def read_topic_files(spark: SparkSession, topic_path: str) -> DataFrame:
    return spark.read.schema(StructType(ENVELOPE.fields + [StructField("run_id", LongType())])).option("basePath", topic_path).parquet(topic_path)


def next_run_id(seen: DataFrame) -> int:
    """One more than the largest run in the ledger (1 for an empty ledger)."""
    top = seen.agg(F.max("run_id")).first()[0]
    return 1 if top is None else int(top) + 1


def publish_run(
    spark: SparkSession,
    search_pages: DataFrame,
    api: DataFrame,
    pages: DataFrame,
    seen: DataFrame,
    topic_path: str,
    ledger_path: str,
    run_id: int,
    sink: dict[str, str] | None = None,
) -> DataFrame:
    """Publish the new postings of the given crawls as run ``run_id``; return (jobId, payload) sent.

    ``seen`` must hold only ledger entries of runs before ``run_id``.
    """
    postings = new_postings(search_pages, api, pages, seen)
    messages = wire.encode_posting_messages(postings)
    write_topic(messages, topic_path, run_id, sink)
    sent = spark.read.parquet(f"{topic_path.rstrip('/')}/run_id={run_id}")
    published = sent.select(
        F.get_json_object(utf8_text(F.col("value")), "$.jobId").alias("jobId"),
        utf8_text(F.col("value")).alias("payload"),
    )
    ledger.write_run(published, ledger_path, run_id)
    return published


def publish_new_postings(
    spark: SparkSession,
    search_pages: DataFrame,
    api: DataFrame,
    pages: DataFrame,
    seen_ids: DataFrame,
    topic_path: str,
    ledger_path: str,
) -> DataFrame:
    """One publish run against the landed ledger plus the ledger this job keeps at ``ledger_path``."""
    seen = seen_ids.select("jobId", "run_id").unionByName(ledger.read_ledger(spark, ledger_path))
    run_id = next_run_id(seen)
    return publish_run(spark, search_pages, api, pages, seen, topic_path, ledger_path, run_id)


def republish_lost_postings(
    search_pages: DataFrame, api: DataFrame, pages: DataFrame, seen_ids: DataFrame, envelopes: DataFrame, work: str
) -> DataFrame:
    """Send postings again that the ledger lists but the topic never received; return every lost id.

    Postings are rebuilt from the landed pages and written to the topic files below ``work``.
    An id that no kept page shows can't be rebuilt: its row has only the id and the run that
    first listed it.  The ledger stays as it is, since it lists these ids already.
    """
    spark = seen_ids.sparkSession
    received = wire.decode_postings(envelopes).select("jobId")
    lost = seen_ids.groupBy("jobId").agg(F.min("run_id").alias("first_run")).join(received, "jobId", "left_anti")
    lost.write.parquet(f"{work}/lost")
    lost = spark.read.parquet(f"{work}/lost")
    found = cards.first_sightings(search_pages).join(lost, "jobId", "left_semi")
    detail.enrich_postings(found, api, pages).write.parquet(f"{work}/rebuilt")
    rebuilt = spark.read.parquet(f"{work}/rebuilt")
    write_topic(wire.encode_posting_messages(rebuilt), f"{work}/topic", next_run_id(seen_ids))
    return lost.join(rebuilt, "jobId", "left").select(
        "jobId", "first_run", "route", *cards.CARD_COLS[1:], "description", "requirements", "applyLink"
    )


def send_once(rows: DataFrame, key: str, work: str, sink: dict[str, str] | None = None, topic: str = "jobs") -> DataFrame:
    """Send the ``payload`` of rows whose ``key`` no earlier call with the same ``work`` folder has sent; return these rows.

    Messages are written first, then the keys to a record of what was sent.  A run that fails
    before that is repeated under its number and replaces what it has written.
    """
    spark = rows.sparkSession
    schema = f"{key} string, run_id long"
    sent = spark.createDataFrame([], schema)
    if files.exists(spark, f"{work}/sent"):
        sent = spark.read.schema(schema).option("basePath", f"{work}/sent").parquet(f"{work}/sent")
    run_id = next_run_id(sent)
    rows = saved(rows, "rows-to-send")
    path = f"{work}/rows/run_id={run_id}"
    rows.join(narrowed(sent.select(key), key, rows, key), key, "left_anti").write.mode("overwrite").parquet(path)
    rows = spark.read.parquet(path)
    messages = rows.select(F.lit(None).cast("binary").alias("key"), F.encode("payload", "UTF-8").alias("value"))
    write_topic(messages, f"{work}/topic", run_id, sink, topic)
    rows.select(key).write.mode("overwrite").parquet(f"{work}/sent/run_id={run_id}")
    return rows


def publish_feed_postings(polls: DataFrame, work: str, sink: dict[str, str] | None = None) -> DataFrame:
    """Send a posting for every feed link not yet sent to a feed topic of their own; return them."""
    return send_once(feeds.publish_feed_postings(polls), "link", work, sink, "feed-postings")


def crawl_runs(crawls: DataFrame, n_runs: int) -> list[tuple[int, int]]:
    """Split crawl ids into ``n_runs`` successive, non-empty ``[lo, hi]`` ranges in id order.

    Only the range bounds come to the driver (a quantile sketch of the ids).
    """
    qs = [i / n_runs for i in range(1, n_runs)]
    bounds = crawls.approxQuantile("crawl_id", qs, 0.0) if qs else []
    lo_hi = crawls.agg(F.min("crawl_id"), F.max("crawl_id")).first()
    if lo_hi[0] is None:
        return []
    cuts = sorted({int(b) for b in bounds if lo_hi[0] <= b < lo_hi[1]})
    edges = [int(lo_hi[0]) - 1, *cuts, int(lo_hi[1])]
    return [(edges[i] + 1, edges[i + 1]) for i in range(len(edges) - 1)]


def hourly_runs(
    spark: SparkSession,
    search_pages: DataFrame,
    api: DataFrame,
    pages: DataFrame,
    seen_ids: DataFrame,
    work: str,
    n_runs: int = 3,
    sink: dict[str, str] | None = None,
) -> DataFrame:
    """Successive scheduled runs over whole crawls in id order, then archive and bronze drain the topic.

    Each run publishes the landed crawls that no earlier run took, nor an earlier call with
    the same ``work`` folder, against the landed ledger plus the ledger earlier runs left; the archive and the bronze
    loader are streaming queries over the published topic files, each with
    its own checkpoint, started after every run with an ``availableNow``
    trigger so each message is drained once.  Returns (jobId, payload, run_id).
    """
    from postlake.streaming import topic as topic_stream

    topic_path, ledger_path, taken_path = f"{work}/topic", f"{work}/ledger", f"{work}/taken_crawls"
    if files.exists(spark, taken_path):
        taken = spark.read.schema("crawl_id long").parquet(f"{taken_path}/*")
        search_pages = search_pages.join(taken, "crawl_id", "left_anti")
    # The ranges are fixed before the first run records what it took.
    for lo, hi in crawl_runs(search_pages.select("crawl_id").distinct(), n_runs):
        batch = search_pages.where(F.col("crawl_id").between(lo, hi))
        seen = seen_ids.select("jobId", "run_id").unionByName(ledger.read_ledger(spark, ledger_path))
        run_id = next_run_id(seen)
        publish_run(spark, batch, api, pages, seen, topic_path, ledger_path, run_id, sink)
        batch.select("crawl_id").distinct().write.parquet(f"{taken_path}/run-{run_id}-{lo}")
        topic_stream.start_archive(
            topic_stream.topic_stream(spark, topic_path), f"{work}/archive", f"{work}/_checkpoints/archive"
        )
        topic_stream.start_bronze_ingest(
            topic_stream.topic_stream(spark, topic_path), f"{work}/bronze", f"{work}/_checkpoints/bronze"
        )
    sent = read_topic_files(spark, topic_path)
    text = utf8_text(F.col("value"))
    return sent.select(F.get_json_object(text, "$.jobId").alias("jobId"), text.alias("payload"), "run_id")
