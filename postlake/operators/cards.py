"""Search-result pages to job cards: pagination cut, first sightings, repeats removed.

Arrival order of cards is ``(crawl_id, page_no, card_pos)``.  Pages are parsed
once (one Arrow UDF call per page), then every step is a native DataFrame
operation: a window per crawl over scalar page facts for the pagination
cut (cards rejoin by page key) and a partially
aggregated ``min`` per job id for "first sighting", which keeps a hot id (for
example the empty id shared by every card without one) from landing in one
task with all its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlake.functions import html
from postlake.functions.text import is_ok, strip_ws
from postlake.operators.narrow import narrowed
from postlake.session import saved

CARD_COLS = ["jobId", "title", "company", "location", "skills", "applyUrl"]
SIGHTING_COLS = ["jobId", "crawl_id", "page_no", "card_pos", "title", "company", "location", "skills", "applyUrl"]


def _spread(pages: DataFrame) -> DataFrame:
    """Spread pages over all cores when they arrive in fewer splits than that.

    Parsing costs far more than moving a page.  The input then has less than one split a core,
    which bounds what is moved; larger inputs are parsed where they are read.
    """
    cores = pages.sparkSession.sparkContext.defaultParallelism
    return pages.repartition(cores) if pages.rdd.getNumPartitions() < cores else pages


def _card(c, fields: list[str]):
    """A parsed card as a struct of those of the six card fields."""
    card = {
        "jobId": F.substring_index(F.coalesce(c["urn"], F.lit("")), ":", -1),
        "title": c["title"],
        "company": c["company"],
        "location": c["location"],
        "skills": strip_ws(F.replace(c["skills_raw"], F.lit("Skills:"), F.lit(""))),
        "applyUrl": c["href"],
    }
    return F.struct(*[card[f].alias(f) for f in fields])


def parsed_pages(pages: DataFrame, fields: list[str] = CARD_COLS) -> DataFrame:
    """Pages with their fetch outcome ``ok`` and parsed ``cards`` (NULL unless ok with html)."""
    ok = is_ok(F.col("status"))
    facts = pages.withColumn("ok", ok).withColumn("facts", html.card_facts(F.when(ok, F.col("html"))))
    return facts.withColumn("cards", F.transform("facts", lambda c: _card(c, fields)))


def landed_pages(search_pages: DataFrame, fields: list[str] = CARD_COLS) -> DataFrame:
    """One row per distinct landed page with its parsed cards.

    Cards are shuffled with their page, and Spark can't tell which of their fields are read
    afterwards: a job that reads only some names them in ``fields``.

    Columns: crawl_id, page_no, status, ok, cards (NULL unless ok with html),
    n_cards (0 without cards), fetched_at and n_copies (landed rows of that page).
    Copies of a page are identical, so any copy stands for the page; the
    grouping is partial on the map side and hashed by page, so a crawl with
    many pages spreads over many tasks.
    """
    pages = _spread(search_pages.select("crawl_id", "page_no", "status", "fetched_at", "html"))
    parsed = parsed_pages(pages, fields)
    # One struct per page: the pagination cut reads other fields of it than the cards' users do,
    # and only an equal shuffle of whole pages lets Spark parse them once for both.
    page = F.struct("status", "ok", "fetched_at", "cards")
    grouped = (
        parsed.groupBy("crawl_id", "page_no")
        .agg(F.any_value(page).alias("_page"), F.count(F.lit(1)).alias("n_copies"))
        .select("crawl_id", "page_no", "_page.*", "n_copies")
    )
    return grouped.withColumn(
        "n_cards", F.when(F.col("cards").isNull(), F.lit(0)).otherwise(F.size("cards")).cast("int")
    )


def mark_kept(landed: DataFrame) -> DataFrame:
    """Add ``kept`` (page before the crawl's first missing, failed or empty page), ``start``
    (cards on earlier kept pages) and ``kept_pages`` (kept pages of the crawl).

    The per-crawl window runs over four scalar columns per page only; the
    parsed cards stay where the page grouping put them and meet the marks in
    a join on the page key, which that grouping's partitioning already serves.
    """
    by_crawl = Window.partitionBy("crawl_id").orderBy("page_no")
    upto = by_crawl.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = by_crawl.rowsBetween(Window.unboundedPreceding, -1)
    good = (
        F.col("ok")
        & (F.col("n_cards") > 0)
        & (F.col("page_no") == F.row_number().over(by_crawl) - 1)
    )
    facts = landed.select("crawl_id", "page_no", "ok", "n_cards")
    marks = facts.withColumn("_good", good.cast("int")).withColumn(
        "kept", F.coalesce(F.min("_good").over(upto), F.lit(0)) == 1
    )
    marks = marks.withColumn(
        "start", F.coalesce(F.sum("n_cards").over(before), F.lit(0)).cast("long")
    ).withColumn(
        "kept_pages",
        F.sum(F.col("kept").cast("int")).over(Window.partitionBy("crawl_id")).cast("int"),
    )
    marks = marks.select("crawl_id", "page_no", "kept", "start", "kept_pages")
    return landed.join(marks, ["crawl_id", "page_no"])


def kept_pages(search_pages: DataFrame, marked: DataFrame | None = None) -> DataFrame:
    """Pages kept by the pagination cut, with their cards.

    A job that has parsed and marked the same pages before gives them as ``marked``; they are not parsed again.
    """
    if marked is None:
        marked = mark_kept(landed_pages(search_pages.where(F.col("page_no") >= 0)))
    return marked.where("kept")


def crawl_prefix(search_pages: DataFrame) -> DataFrame:
    """Per kept page: card count and start offset (cards on earlier kept pages of the crawl)."""
    return kept_pages(search_pages).select("crawl_id", "page_no", "n_cards", "start")


def _explode_cards(pages: DataFrame) -> DataFrame:
    return pages.select(
        "crawl_id", "page_no", F.posexplode("cards").alias("card_pos", "card")
    ).select("crawl_id", "page_no", "card_pos", *[F.col("card")[c].alias(c) for c in CARD_COLS])


def extract_cards(search_pages: DataFrame) -> DataFrame:
    """Every card of every distinct ok page, crawl cuts not applied, in document order."""
    pages = landed_pages(search_pages).where(F.col("cards").isNotNull())
    return _explode_cards(pages).select(
        "crawl_id", "page_no", "card_pos", *CARD_COLS
    )


def kept_cards(search_pages: DataFrame, marked: DataFrame | None = None) -> DataFrame:
    """Cards of kept pages, each sighting a row (repeats on a page included); ``marked`` as for :func:`kept_pages`."""
    return _explode_cards(kept_pages(search_pages, marked))


def first_of(cards: DataFrame, key: str, order: list[str], cols: list[str]) -> DataFrame:
    """The first row per ``key`` by ``order``, all of ``cols`` from that row.

    A ``min`` over a struct led by the order columns: aggregated partially
    before the shuffle, so a key holding a large share of rows costs one row
    per task, not one task holding them all.
    """
    rest = [c for c in cols if c != key and c not in order]
    best = F.min(F.struct(*[F.col(c) for c in order + rest])).alias("_first")
    return cards.groupBy(key).agg(best).select(key, *[F.col("_first")[c].alias(c) for c in order + rest])


def first_sightings(search_pages: DataFrame, marked: DataFrame | None = None) -> DataFrame:
    """The first card per job id across all kept pages, in arrival order; ``marked`` as for :func:`kept_pages`."""
    firsts = first_of(kept_cards(search_pages, marked), "jobId", ["crawl_id", "page_no", "card_pos"], SIGHTING_COLS)
    return firsts.select(*SIGHTING_COLS)


def drop_seen(cards: DataFrame, seen_ids: DataFrame) -> DataFrame:
    """Cards whose id no ledger row lists, under any run (exact string match).

    The ledger is first narrowed to the ids of the cards, so a run shuffles its own ids, not all ever published.
    """
    cards = saved(cards, "sighted-cards")
    return cards.join(narrowed(seen_ids.select("jobId"), "jobId", cards, "jobId"), "jobId", "left_anti")


def drop_seen_cards(search_pages: DataFrame, seen_ids: DataFrame, marked: DataFrame | None = None) -> DataFrame:
    """First-sighted cards that were never published; ``marked`` as for :func:`kept_pages`."""
    return drop_seen(first_sightings(search_pages, marked), seen_ids).select(*SIGHTING_COLS)
