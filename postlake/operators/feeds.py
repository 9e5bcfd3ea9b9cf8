"""RSS polls to feed items, first sighting per link, and feed-postings messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake import schemas
from postlake.functions import rss
from postlake.functions.times import iso_utc
from postlake.operators.cards import kept_pages
from postlake.operators.wire import KEEP_NULLS
from postlake.schemas import FEED_RECORD_FIELDS
from postlake.session import ship_package

ITEM_COLS = ["poll_id", "item_pos", "title", "company", "link", "published", "fetched_at"]
_items_udf = F.udf(lambda doc: rss.feed_items(doc), schemas.FEED_ITEMS, useArrow=True).asNondeterministic()


def extract_feed_items(feeds: DataFrame) -> DataFrame:
    """One row per item of each poll, in document order; truncated documents keep their closed items."""
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    if spark is not None:
        ship_package(spark)
    polls = feeds.select("poll_id", "fetched_at", _items_udf(F.col("xml")).alias("items"))
    items = polls.select("poll_id", "fetched_at", F.explode("items").alias("it"))
    return items.select(
        "poll_id",
        F.col("it.item_pos").cast("int").alias("item_pos"),
        F.col("it.title").alias("title"),
        F.coalesce(F.col("it.author"), F.lit("")).alias("company"),
        F.col("it.link").alias("link"),
        F.col("it.published").alias("published"),
        iso_utc(F.col("fetched_at")).alias("fetched_at"),
        F.col("fetched_at").alias("_fetched_ts"),
    )


def feed_payload() -> Column:
    return F.to_json(F.struct(*[F.col(c) for c in FEED_RECORD_FIELDS]), KEEP_NULLS)


def first_item() -> Column:
    """Aggregate: the first item of a group in poll order (fetched_at, poll_id, item_pos)."""
    return F.min(F.struct("_fetched_ts", "poll_id", "item_pos", "title", "company", "published", "fetched_at")).alias("_first")


def postings_of(links: DataFrame) -> DataFrame:
    """One feed posting per link, from its first item, with its message payload."""
    postings = links.select("link", *[F.col("_first")[c].alias(c) for c in ("title", "company", "published", "fetched_at")])
    return postings.withColumn("payload", feed_payload())


def publish_feed_postings(feeds: DataFrame) -> DataFrame:
    """One feed posting per distinct link of all polls."""
    items = extract_feed_items(feeds).where(F.col("link").isNotNull())
    return postings_of(items.groupBy("link").agg(first_item()))


def feed_item_lifetimes(feeds: DataFrame) -> DataFrame:
    """Per link: first and last poll time showing it, polls, items and distinct titles."""
    items = extract_feed_items(feeds).where(F.col("link").isNotNull())
    return items.groupBy("link").agg(
        F.min("_fetched_ts").alias("first_seen"),
        F.max("_fetched_ts").alias("last_seen"),
        F.count_distinct("poll_id").alias("n_polls"),
        F.count(F.lit(1)).alias("n_items"),
        F.count_distinct("title").alias("n_titles"),
    )


def link_job_id(link: Column) -> Column:
    """The digits that end a link's path, one closing slash aside; NULL when it ends otherwise."""
    path = F.regexp_extract(link, r"^[^?#]*", 0)
    return F.nullif(F.regexp_extract(path, r"([0-9]+)/?\z", 1), F.lit(""))


def feed_card_overlap(feeds: DataFrame, search_pages: DataFrame) -> DataFrame:
    """Every feed link with the job it names, and how often and since when search cards show that job."""
    items = extract_feed_items(feeds).where(F.col("link").isNotNull())
    links = items.groupBy("link").agg(
        F.count_distinct("poll_id").alias("n_polls"), F.min("_fetched_ts").alias("first_in_feed")
    )
    shown = kept_pages(search_pages).select("fetched_at", F.explode("cards.jobId").alias("jobId"))
    on_cards = shown.groupBy("jobId").agg(
        F.count(F.lit(1)).alias("n_cards"), F.min("fetched_at").alias("first_on_card")
    )
    return links.withColumn("jobId", link_job_id(F.col("link"))).join(on_cards, "jobId", "left").select(
        "link", "jobId", "n_polls", F.coalesce("n_cards", F.lit(0)).cast("long").alias("n_cards"), "first_in_feed", "first_on_card"
    )
