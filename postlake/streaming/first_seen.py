"""Streaming first-sighting jobs: card ids, published postings and feed links, each emitted once.

What has been seen is kept in the state store, in the checkpoint of each query, and never expires,
so a micro-batch costs what it brings.  Cards take two queries, one after the other:

* landed search pages to the cards of kept pages; the state of a crawl is the page it has come
  to and the pages that wait for an earlier one;
* these cards to first sightings; the state of a job id is its first card.

The first writes with Spark's exactly-once file sink, which the second reads as a stream.  The second
replaces the output of a micro-batch that is run again after a failure.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from postlake.functions.text import utf8_text
from postlake.operators import cards, detail, feeds, ledger, wire
from postlake.plans.publish import write_topic
from postlake.schemas import FEEDS, SEARCH_PAGES
from postlake.session import ship_package
from postlake.sources import files
from postlake.streaming.changelog import write_changelog

#: The cards of a kept page, as JSON text.
KEPT_PAGES = "crawl_id long, page_no int, cards string"
CARDS = "array<struct<jobId: string, title: string, company: string, location: string, skills: string, applyUrl: string>>"
EMITTED = "jobId string, crawl_id long, page_no int, card_pos int, title string, company string, " \
    "location string, skills string, applyUrl string"
#: Stands for the next page of a crawl that has ended.
ENDED = -1


def pages_stream(spark: SparkSession, source: str, glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Landed search pages as a stream (file source; one file or more per landed crawl)."""
    reader = spark.readStream.schema(SEARCH_PAGES)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def _follow_crawl(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Put out the pages that a crawl has come to, in order, up to its first page without cards.

    A page whose predecessor hasn't arrived waits in the state; a page landed again is ignored.
    """
    following, waiting = state.get if state.exists else (0, "{}")
    held = {int(page): text for page, text in json.loads(waiting).items()}
    for batch in batches:
        if following != ENDED:
            for page, text in zip(batch["page_no"].tolist(), batch["cards"]):
                if page >= following:
                    held.setdefault(page, text)
    kept = []
    while following in held:
        text = held.pop(following)
        if text is None:
            following, held = ENDED, {}
        else:
            kept.append((key[0], following, text))
            following += 1
    state.update((following, json.dumps(held)))
    yield pd.DataFrame(kept, columns=["crawl_id", "page_no", "cards"])


def kept_page_stream(pages: DataFrame) -> DataFrame:
    """The pages of each crawl before its first missing, failed or empty one, each once, with their cards."""
    ship_package(pages.sparkSession)
    parsed = cards.parsed_pages(pages.where("page_no >= 0")).where("crawl_id is not null")
    some = F.when(F.size("cards") > 0, F.to_json("cards"))
    return parsed.select("crawl_id", "page_no", some.alias("cards")).groupBy("crawl_id").applyInPandasWithState(
        _follow_crawl, KEPT_PAGES, "following int, waiting string", "append", GroupStateTimeout.NoTimeout
    )


def first_card_stream(kept: DataFrame) -> DataFrame:
    """The first card of each job id, put out only by the micro-batch that first brings the id."""
    shown = kept.select("crawl_id", "page_no", F.posexplode(F.from_json("cards", CARDS)).alias("card_pos", "card"))
    first = F.min(F.struct("crawl_id", "page_no", "card_pos", "card")).alias("_first")
    ids = _new_groups(shown.withColumn("jobId", F.col("card.jobId")), "jobId", first)
    place = [F.col("_first")[c].alias(c) for c in ("crawl_id", "page_no", "card_pos")]
    return ids.select("jobId", *place, *[F.col("_first.card")[c].alias(c) for c in cards.CARD_COLS[1:]])


def _new_groups(rows: DataFrame, key: str, first) -> DataFrame:
    """Groups that no earlier micro-batch had, with the aggregate ``first``; the state keeps one row per key for good."""
    # All rows of a micro-batch have one time: a key is new when it has been seen at one time only.
    rows = rows.withColumn("_now", F.current_timestamp())
    groups = rows.groupBy(key).agg(first, F.min("_now").alias("_since"), F.max("_now").alias("_latest"))
    return groups.where("_since = _latest")


def _start(writer, once: bool):
    query = (writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")).start()
    if once:
        query.awaitTermination()
    return query


def _start_cards(pages: DataFrame, work: str, checkpoint: str, each_batch, once: bool):
    """Start both queries over cards; the second, which is returned, gives new first sightings to ``each_batch``."""
    spark = pages.sparkSession
    kept = kept_page_stream(pages).writeStream.format("parquet").option("path", f"{work}/kept_pages")
    _start(kept.option("checkpointLocation", f"{checkpoint}/kept_pages"), once)
    kept = spark.readStream.schema(KEPT_PAGES).parquet(f"{work}/kept_pages")
    firsts = first_card_stream(kept).writeStream.outputMode("update").foreachBatch(each_batch)
    return _start(firsts.option("checkpointLocation", f"{checkpoint}/first_cards"), once)


def start_first_seen(stream: DataFrame, work: str, checkpoint: str, once: bool = True):
    """Put out the first sighting of every job id below ``work``."""
    return _start_cards(stream, work, checkpoint, write_changelog(f"{work}/emitted"), once)


def read_first_seen(spark: SparkSession, work: str) -> DataFrame:
    if not files.exists(spark, f"{work}/emitted"):
        return spark.createDataFrame([], EMITTED)
    rows = spark.read.schema(f"{EMITTED}, batch_id long").option("basePath", f"{work}/emitted").parquet(f"{work}/emitted")
    return rows.select(*cards.SIGHTING_COLS)


# ----------------------------------------------------------------------------- continuous publisher


def publish_batch(work: str, api: Callable[[], DataFrame], detail_pages: Callable[[], DataFrame], seen: DataFrame):
    """``foreachBatch`` function of the continuous publisher.

    New first sightings minus the landed ledger are enriched, sent as topic messages
    (``topic/run_id=<batch>``), then appended to the ledger (``ledger/run_id=<batch>``).
    ``api`` and ``detail_pages`` open their tables anew for every batch, so that responses
    landed since the start count.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        postings = detail.enrich_postings(cards.drop_seen(batch, seen), api(), detail_pages())
        write_topic(wire.encode_posting_messages(postings), f"{work}/topic", batch_id)
        sent = batch.sparkSession.read.parquet(f"{work}/topic/run_id={batch_id}")
        ids = sent.select(F.get_json_object(utf8_text(F.col("value")), "$.jobId").alias("jobId"))
        ledger.write_run(ids, f"{work}/ledger", batch_id)

    return run


def start_publisher(stream: DataFrame, work: str, checkpoint: str, api, detail_pages, seen, once: bool = True):
    return _start_cards(stream, work, checkpoint, publish_batch(work, api, detail_pages, seen), once)


def read_published(spark: SparkSession, work: str) -> DataFrame:
    """(jobId, payload) of every message the continuous publisher sent."""
    path = f"{work}/topic"
    if not files.exists(spark, path):
        return spark.createDataFrame([], "jobId string, payload string")
    sent = spark.read.option("basePath", path).parquet(path)
    text = utf8_text(F.col("value"))
    return sent.select(F.get_json_object(text, "$.jobId").alias("jobId"), text.alias("payload"))


# ----------------------------------------------------------------------------- feed links


FEED_EMITTED = "link string, title string, company string, published string, fetched_at string, payload string"


def feeds_stream(spark: SparkSession, source: str, glob: str | None = None, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(FEEDS)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def new_feed_postings(stream: DataFrame) -> DataFrame:
    """The first item of each link, put out only by the micro-batch that first brings the link."""
    items = feeds.extract_feed_items(stream).where(F.col("link").isNotNull())
    return feeds.postings_of(_new_groups(items, "link", feeds.first_item()))


def start_feed_first_seen(stream: DataFrame, work: str, checkpoint: str, once: bool = True):
    writer = new_feed_postings(stream).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    return _start(writer.foreachBatch(write_changelog(f"{work}/emitted")), once)


def read_feed_first_seen(spark: SparkSession, work: str) -> DataFrame:
    path = f"{work}/emitted"
    rows = spark.read.schema(f"{FEED_EMITTED}, batch_id long").option("basePath", path).parquet(path)
    return rows.select("link", "title", "company", "published", "fetched_at", "payload")
