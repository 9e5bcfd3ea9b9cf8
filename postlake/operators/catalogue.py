"""Reports that bring the sources together or follow them over time: known jobs, message fields, skills in demand."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlake.functions.text import parse_object_of, utf8_text
from postlake.functions.times import utc_date
from postlake.operators import cards, feeds, search, topic, wire
from postlake.schemas import POSTING_FIELDS
from postlake.session import saved
from postlake.sources import files

SOURCES = ("topic", "card", "feed")
DESCRIBED = ("title", "company", "location", "url")


def posting_catalogue(envelopes: DataFrame, search_pages: DataFrame, board_feeds: DataFrame) -> DataFrame:
    """Every known job once: what the best source says of it, the sources that have it, and since and until when.

    A source counts with one posting per job: the last message, the first card, the last feed
    item.  Each is found by a partial aggregation, and one more merges the three; no source is joined.
    """
    messages = wire.decode_postings(envelopes, extra=("timestamp",)).select(
        "jobId", "title", "company", "location", F.col("applyUrl").alias("url"), "partition", "offset", F.col("timestamp").alias("at")
    )
    shown = cards.kept_pages(search_pages).select(
        "crawl_id", "page_no", F.col("fetched_at").alias("at"), F.posexplode("cards").alias("card_pos", "card")
    )
    shown = shown.select("crawl_id", "page_no", "card_pos", "at", "card.*").withColumnRenamed("applyUrl", "url")
    items = feeds.extract_feed_items(board_feeds).where(F.col("link").isNotNull()).select(
        feeds.link_job_id(F.col("link")).alias("jobId"), "title", "company", F.lit(None).cast("string").alias("location"),
        F.col("link").alias("url"), "poll_id", "item_pos", F.col("_fetched_ts").alias("at"),
    )
    parts = []
    for rank, (rows, best, order) in enumerate((
        (messages, F.max, ("at", "partition", "offset")),
        (shown, F.min, ("crawl_id", "page_no", "card_pos")),
        (items, F.max, ("at", "poll_id", "item_pos")),
    )):
        one = best(F.struct(*order, F.struct(*DESCRIBED).alias("posting"))).alias("_one")
        jobs = rows.where("jobId != ''").groupBy("jobId").agg(one, F.min("at").alias("first"), F.max("at").alias("last"))
        parts.append(jobs.select("jobId", F.lit(rank).alias("source"), "_one.posting.*", "first", "last"))
    every = reduce(DataFrame.unionByName, parts)

    def first_known(field: str):
        return F.min(F.when(F.col(field) != "", F.struct("source", field)))[field].alias(field)

    named = F.transform(F.array_sort(F.collect_set("source")), lambda s: F.get(F.array(*map(F.lit, SOURCES)), s))
    return every.groupBy("jobId").agg(
        *map(first_known, DESCRIBED), named.alias("sources"), F.min("first").alias("first_seen"), F.max("last").alias("last_seen")
    )


def write_catalogue(spark: SparkSession, rows: DataFrame, table: str) -> DataFrame:
    """Make ``rows`` the live version of the catalogue at ``table``, in place of the one before; return it."""
    folder = files.new_folder(table, "rows")
    rows.write.parquet(folder)
    files.set_live_folders(spark, table, [folder])
    return spark.read.parquet(*files.live_folders(spark, table))


def topic_field_census(envelopes: DataFrame, of: str = wire.DEFAULT_TOPIC) -> DataFrame:
    """Every top-level key of the topic's JSON objects with each type of its values: how often, since when, and what bronze keeps.

    Of a key that a message repeats, the last value counts.
    """
    read = parse_object_of(utf8_text(F.col("value")), "map<string, variant>")
    rows = wire.of_topic(envelopes, of).select("timestamp", F.map_entries(read).alias("fields"))
    last = F.filter("fields", lambda f, i: ~F.exists(F.slice("fields", i + 2, F.size("fields")), lambda later: later["key"] == f["key"]))
    rows = rows.select("timestamp", F.explode(last).alias("f")).select("timestamp", F.col("f.key").alias("field"), F.schema_of_variant("f.value").alias("read"))
    kind = (
        F.when(F.col("read").isNull() | (F.col("read") == "VOID"), "null")
        .when(F.col("read") == "STRING", "string")
        .when(F.col("read") == "BOOLEAN", "boolean")
        .when(F.col("read").startswith("ARRAY"), "array")
        .when(F.col("read").startswith("OBJECT"), "object")
        .otherwise("number")
    )
    is_list = F.col("field") == "requirements"
    kept = F.col("type").isin("null", "array") & is_list | F.col("type").isin("null", "string") & ~is_list
    fate = F.when(~F.col("field").isin(POSTING_FIELDS), "dropped").when(kept, "kept").when(is_list, "dropped").otherwise("converted")
    return rows.withColumn("type", kind).groupBy("field", "type").agg(
        F.count(F.lit(1)).alias("n_messages"), F.min("timestamp").alias("first_timestamp"), F.max("timestamp").alias("last_timestamp")
    ).withColumn("in_bronze", fate)


def skill_demand_weekly(envelopes: DataFrame, weeks_before: int = 4) -> DataFrame:
    """Per week and skill: postings first sent that week that name it, their share, and the mean share of the weeks before.

    Weeks start on Monday in UTC.  Every week with postings has a row for every skill.
    """
    latest = saved(topic.latest_posting_per_job(envelopes), "current-postings")
    sent = wire.decode_postings(envelopes, extra=("timestamp",)).where(F.col("jobId").isNotNull())
    monday = F.trunc(utc_date(F.min("timestamp")), "week")
    weeks = saved(sent.groupBy("jobId").agg(monday.alias("week")), "posting-weeks")
    totals = weeks.groupBy("week").agg(F.count(F.lit(1)).alias("n_all"))
    named = search.tag_posting_skills(latest).join(weeks, "jobId").groupBy("week", "skill").agg(F.count(F.lit(1)).alias("n"))
    named = saved(named, "skill-weeks")
    # Each skill takes the list of weeks, which is short however many postings there are.
    listed = totals.agg(F.collect_list(F.struct("week", "n_all")).alias("weeks"))
    grid = named.select("skill").distinct().join(F.broadcast(listed)).select("skill", F.inline("weeks"))
    counted = grid.join(named, ["week", "skill"], "left").withColumn("n_postings", F.coalesce("n", F.lit(0)))
    before = Window.partitionBy("skill").orderBy("week").rowsBetween(-weeks_before, -1)
    shares = counted.withColumn("share", F.col("n_postings") / F.col("n_all"))
    return shares.select("week", "skill", "n_postings", "share", F.avg("share").over(before).alias("prev_share"))
