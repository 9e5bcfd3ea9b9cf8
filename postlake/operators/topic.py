"""Reports over the message topic: positions, replays, lateness, versions and approximate statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlake.functions import fold
from postlake.functions.times import utc_date
from postlake.operators.narrow import narrowed
from postlake.operators.wire import DEFAULT_TOPIC, KEEP_NULLS, decode_postings, of_topic
from postlake.schemas import POSTING_FIELDS
from postlake.session import saved
from postlake.sources import files

PAYLOAD_FIELDS = POSTING_FIELDS[1:]


def read_topic(envelopes: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The messages of one topic exactly as stored."""
    return of_topic(envelopes, topic).select("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")


def topic_partition_offsets(envelopes: DataFrame) -> DataFrame:
    """Offset range, message count, NULL values and time range per topic partition."""
    return envelopes.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count(F.lit(1)).alias("n_messages"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("n_null_values"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def topic_replay_duplicates(envelopes: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Values delivered two or more times, with the earliest copy's position."""
    env = of_topic(envelopes, topic).where(F.col("value").isNotNull())
    return (
        env.groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("n_copies"),
            F.count_distinct("partition").alias("n_partitions"),
            F.min(F.struct("timestamp", "partition", "offset")).alias("_first"),
        )
        .where(F.col("n_copies") >= 2)
        .select(
            "value",
            "n_copies",
            "n_partitions",
            F.col("_first.partition").alias("first_partition"),
            F.col("_first.offset").alias("first_offset"),
        )
    )


def late_messages(envelopes: DataFrame, lateness_us: int = 3_600_000_000, bucket: int = 1_000_000) -> DataFrame:
    """Messages whose timestamp is more than ``lateness_us`` before the high mark of earlier offsets.

    The running maximum is computed in two levels so that no task holds a
    whole topic partition: the maximum of each offset bucket, a running
    maximum over buckets (few rows), then a running maximum inside each bucket.
    """
    env = envelopes.select("topic", "partition", "offset", "timestamp").withColumn(
        "_b", F.floor(F.col("offset") / F.lit(bucket))
    )
    per_bucket = env.groupBy("topic", "partition", "_b").agg(F.max("timestamp").alias("_bmax"))
    over_buckets = Window.partitionBy("topic", "partition").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select("topic", "partition", "_b", F.max("_bmax").over(over_buckets).alias("_carry"))
    inside = Window.partitionBy("topic", "partition", "_b").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    marked = env.withColumn("_inmax", F.max("timestamp").over(inside)).join(carried, ["topic", "partition", "_b"])
    high = F.greatest(F.col("_inmax"), F.col("_carry"))
    lateness = F.unix_micros(high) - F.unix_micros(F.col("timestamp"))
    return (
        marked.withColumn("lateness_us", lateness)
        .where(F.col("lateness_us") > F.lit(lateness_us))
        .select("topic", "partition", "offset", "timestamp", "lateness_us")
    )


def _with_time(envelopes: DataFrame, topic: str) -> DataFrame:
    return decode_postings(envelopes, topic, extra=("timestamp",))


LATEST = ["jobId", "_last", "n_messages"]


def _latest(envelopes: DataFrame, topic: str) -> DataFrame:
    rows = _with_time(envelopes, topic).where(F.col("jobId").isNotNull())
    last = F.struct("timestamp", "partition", "offset", *PAYLOAD_FIELDS)
    return rows.groupBy("jobId").agg(F.max(last).alias("_last"), F.count(F.lit(1)).alias("n_messages"))


def _postings(latest: DataFrame) -> DataFrame:
    fields = [F.col("_last")[f].alias(f) for f in PAYLOAD_FIELDS]
    return latest.select("jobId", *fields, F.col("_last.timestamp").alias("last_timestamp"), "n_messages")


def latest_posting_per_job(envelopes: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """One row per job id: its most recent message (timestamp, then partition, then offset) and message count."""
    return _postings(_latest(envelopes, topic))


def merge_latest_postings(envelopes: DataFrame, table: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Merge messages into the current table at ``table`` and return it: one row per job id, as above.

    The table remembers the position of every message it has taken, so that messages may be
    delivered again, in any order and in any batches.  Rows and positions go live in one step.
    """
    spark = envelopes.sparkSession
    rows, *taken = files.live_folders(spark, table) or [None]
    if taken:
        envelopes = envelopes.join(spark.read.parquet(*taken), ["topic", "partition", "offset"], "left_anti")
    positions = files.new_folder(table, "taken")
    of_topic(envelopes, topic).select("topic", "partition", "offset").write.parquet(positions)
    latest = _latest(envelopes, topic)
    if rows:
        both = spark.read.parquet(rows).unionByName(latest)
        latest = both.groupBy("jobId").agg(F.max("_last").alias("_last"), F.sum("n_messages").alias("n_messages"))
    merged = files.new_folder(table, "rows")
    latest.select(*LATEST).write.parquet(merged)
    files.set_live_folders(spark, table, [merged, *taken, positions])
    return _postings(spark.read.parquet(merged))


def _posting_messages(envelopes: DataFrame, topic: str) -> DataFrame:
    content = F.md5(F.to_json(F.struct(*PAYLOAD_FIELDS), KEEP_NULLS))
    rows = _with_time(envelopes, topic).where(F.col("jobId").isNotNull())
    return rows.withColumn("_content", content).withColumn("_hour", F.date_trunc("hour", "timestamp"))


def posting_versions(envelopes: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Runs of equal posting content per job on the topic, each with the interval it was current."""
    return _versions(saved(_posting_messages(envelopes, topic), "posting-messages"))


def merge_posting_versions(envelopes: DataFrame, table: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Merge messages into the history table at ``table`` and return it: the versions of every job, as above.

    The table keeps the messages it has taken.  Only jobs with new messages get their versions anew,
    from their own messages; a reader takes each job's rows from the last merge that had it.
    Messages may be delivered again, in any order and in any batches.  Messages and
    versions go live in one step; the table takes one writer at a time.
    """
    spark = envelopes.sparkSession
    live = files.live_folders(spark, table)
    kept, merges = ([f for f in live if f"/{kind}-" in f] for kind in ("messages", "versions"))
    new, folder = _posting_messages(envelopes, topic), files.new_folder(table, "messages")
    if kept:
        positions = ["topic", "partition", "offset"]
        landed = saved(envelopes.select(*positions), "landed-positions")
        taken = narrowed(spark.read.parquet(*kept).select(*positions), "offset", landed, "offset")
        new = new.join(taken, positions, "left_anti")
    new.write.parquet(folder)
    messages = new = spark.read.parquet(folder)
    if kept:
        earlier = narrowed(spark.read.parquet(*kept), "jobId", new, "jobId")
        messages = new.unionByName(earlier.join(new.select("jobId").distinct(), "jobId", "left_semi"))
    versions = files.new_folder(table, "versions")
    _versions(messages).withColumn("_merge", F.lit(len(merges))).write.parquet(versions)
    files.set_live_folders(spark, table, [*live, folder, versions])
    rows = spark.read.parquet(*merges, versions)
    if merges:
        last = rows.groupBy("jobId").agg(F.max("_merge").alias("_merge"))
        rows = rows.join(last, ["jobId", "_merge"], "left_semi")
    return rows.drop("_merge")


def _versions(rows: DataFrame) -> DataFrame:
    """The versions of all jobs in ``rows``, which are read several times.

    One id may hold a large share of all messages, so no task orders all messages of an id.
    They are compared within each hour; a short row per id and hour carries the last content,
    the message count and the next version over to its neighbours.
    """
    position = ["timestamp", "partition", "offset"]
    by_hour = Window.partitionBy("jobId").orderBy("_hour")
    earlier = by_hour.rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("jobId", "_hour").orderBy(*position)

    hours = rows.groupBy("jobId", "_hour").agg(
        F.max(F.struct(*position, "_content")).alias("_last"), F.count(F.lit(1)).alias("_n")
    )
    hours = hours.select(
        "jobId",
        "_hour",
        F.lag(F.col("_last._content")).over(by_hour).alias("_carried"),
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_n").over(Window.partitionBy("jobId")).alias("_total"),
    )
    numbered = rows.withColumn("_previous", F.lag("_content").over(inside)).withColumn("_nth", F.row_number().over(inside))
    starts = numbered.join(hours, ["jobId", "_hour"]).where(
        ~F.coalesce("_previous", "_carried").eqNullSafe(F.col("_content"))
    )
    starts = saved(starts.withColumn("_at", F.col("_before") + F.col("_nth")), "version-starts")

    start = F.struct("_at", "timestamp")
    hours = starts.groupBy("jobId", "_hour").agg(F.min(start).alias("_first"), F.count(F.lit(1)).alias("_n"))
    hours = hours.select(
        "jobId",
        "_hour",
        F.lead("_first").over(by_hour).alias("_following"),
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_versions"),
    )
    versions = starts.withColumn("_next", F.lead(start).over(inside)).withColumn("_nth", F.row_number().over(inside))
    versions = versions.join(hours, ["jobId", "_hour"]).withColumn("_next", F.coalesce("_next", "_following"))
    return versions.select(
        "jobId",
        (F.col("_versions") + F.col("_nth")).cast("int").alias("version"),
        *PAYLOAD_FIELDS,
        F.col("timestamp").alias("valid_from"),
        F.col("_next.timestamp").alias("valid_to"),
        (F.coalesce(F.col("_next._at"), F.col("_total") + 1) - F.col("_at")).alias("n_messages"),
    )


def company_name_variants(envelopes: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Spellings of one company name grouped by a case- and space-blind normal form."""
    names = (
        decode_postings(envelopes, topic)
        .where(F.col("company").isNotNull())
        .groupBy("company")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    normed = names.withColumn("company_norm", fold.name_norm(F.col("company"))).where(F.col("company_norm") != "")
    return normed.groupBy("company_norm").agg(
        F.array_sort(F.collect_list("company")).alias("variants"),
        F.count(F.lit(1)).alias("n_variants"),
        F.sum("n").cast("long").alias("n_messages"),
    )


def approx_distinct_jobs_daily(envelopes: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Exact messages and approximate distinct job ids per UTC day, from one sketch a day (about 1 % off)."""
    rows = decode_postings(envelopes, topic, extra=("timestamp",))
    return rows.groupBy(utc_date(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("jobId", F.lit(14))), F.lit(0)).alias("n_jobs"),
    )


def approx_top_requirements(envelopes: DataFrame, k: int = 20, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The k requirement items listed by the most messages (an item once per message).

    Counts are exact, computed with map-side partial aggregation; only the
    final top-k is ordered, per partition first, then merged.
    """
    rows = decode_postings(envelopes, topic)
    items = rows.select(
        F.explode(F.array_distinct(F.filter("requirements", lambda x: x.isNotNull() & (x != "")))).alias("item")
    )
    counts = items.groupBy("item").agg(F.count(F.lit(1)).alias("est"))
    top = counts.orderBy(F.desc("est"), F.asc("item")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("est"), F.asc("item")))
    return top.select(rank.cast("int").alias("rank"), "item", "est")


def description_length_quantiles(envelopes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 and exact count and maximum of description length per topic."""
    rows = decode_postings(envelopes, None).where(F.col("description").isNotNull())
    rows = rows.select("topic", F.length("description").cast("long").alias("len"))
    q = F.percentile_approx("len", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q"), F.max("len").alias("max_len")
    ).select(
        "topic",
        "n",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
        "max_len",
    )


# Offset range, counts and time range per topic partition, in plain SQL.
TOPIC_PARTITION_OFFSETS_SQL = """
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset,
       count(*) AS n_messages, count(*) FILTER (WHERE value IS NULL) AS n_null_values,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM envelopes GROUP BY topic, "partition"
"""

# The messages of topic jobs as stored.
READ_TOPIC_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp", "timestampType"
FROM envelopes WHERE topic = 'jobs'
"""


# Values delivered two or more times on topic jobs, with the position of the earliest copy.
TOPIC_REPLAY_DUPLICATES_SQL = """
WITH env AS (SELECT value, partition, "offset", timestamp FROM envelopes WHERE topic = 'jobs' AND value IS NOT NULL),
ranked AS (
  SELECT value, partition, "offset",
         count(*) OVER (PARTITION BY value) AS n_copies,
         row_number() OVER (PARTITION BY value ORDER BY timestamp, partition, "offset") AS rn
  FROM env
),
parts AS (SELECT value, count(DISTINCT partition) AS n_partitions FROM env GROUP BY value)
SELECT r.value, r.n_copies, p.n_partitions, r.partition AS first_partition, r."offset" AS first_offset
FROM ranked r JOIN parts p USING (value)
WHERE r.rn = 1 AND r.n_copies >= 2
"""

# Messages more than one hour before the greatest timestamp of earlier offsets in their partition.
LATE_MESSAGES_SQL = """
WITH marked AS (
  SELECT topic, partition, "offset", timestamp,
         max(timestamp) OVER (PARTITION BY topic, partition ORDER BY "offset"
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high
  FROM envelopes
)
SELECT topic, partition, "offset", timestamp, epoch_us(high) - epoch_us(timestamp) AS lateness_us
FROM marked
WHERE epoch_us(high) - epoch_us(timestamp) > 3600000000
"""
