"""Reports over crawls, cards and new postings.

All are native aggregations: partial (map-side) aggregation before each
shuffle, exact distinct counts via Spark's distinct-aggregate rewrite, and no
per-group collection of unbounded lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlake.functions import fold
from postlake.functions.text import is_ok, strip_ws
from postlake.functions.times import utc_date
from postlake.operators import cards as C
from postlake.operators import detail
from postlake.session import saved

CARD_FIELDS_CHANGING = ["title", "company", "location", "skills", "applyUrl"]


def crawl_stats(crawls: DataFrame, search_pages: DataFrame, seen_ids: DataFrame) -> DataFrame:
    """Per crawl: pages kept, cards read, distinct and new jobs, and why the crawl stopped.

    The pages are parsed once and written down, since both the counts and the new jobs are read from them.
    """
    marked = C.mark_kept(C.landed_pages(search_pages.where(F.col("page_no") >= 0)))
    marked = saved(marked.select("crawl_id", "page_no", "ok", "n_cards", "kept", "cards"), "marked-pages")
    kept = marked.where("kept")
    per_crawl = kept.groupBy("crawl_id").agg(
        F.count(F.lit(1)).cast("int").alias("kept_pages"), F.sum("n_cards").cast("long").alias("n_cards")
    )
    jobs = C._explode_cards(kept).groupBy("crawl_id").agg(F.count_distinct("jobId").alias("n_jobs"))
    new = C.drop_seen_cards(search_pages, seen_ids, marked).groupBy("crawl_id").agg(F.count(F.lit(1)).alias("n_new"))
    # The page right after the kept prefix tells why the crawl stopped.
    stopper = marked.select(
        F.col("crawl_id").alias("_stop_crawl"), F.col("page_no").alias("_stop_page"), F.col("ok").alias("_stop_ok")
    )
    base = crawls.select("crawl_id").join(per_crawl, "crawl_id", "left").join(jobs, "crawl_id", "left")
    base = base.join(new, "crawl_id", "left").select(
        "crawl_id",
        F.coalesce("kept_pages", F.lit(0)).cast("int").alias("kept_pages"),
        F.coalesce("n_cards", F.lit(0)).cast("long").alias("n_cards"),
        F.coalesce("n_jobs", F.lit(0)).cast("long").alias("n_jobs"),
        F.coalesce("n_new", F.lit(0)).cast("long").alias("n_new"),
    )
    joined = base.join(
        stopper,
        (F.col("crawl_id") == F.col("_stop_crawl")) & (F.col("_stop_page") == F.col("kept_pages")),
        "left",
    )
    stop = (
        F.when(F.col("_stop_page").isNull(), "missing")
        .when(~F.col("_stop_ok"), "failed")
        .otherwise("empty")
    )
    return joined.select("crawl_id", "kept_pages", "n_cards", "n_jobs", "n_new", stop.alias("stop"))


def page_audit(crawls: DataFrame, search_pages: DataFrame) -> DataFrame:
    """Every distinct landed page: copies, state (kept, stop, after_stop), ok, cards, known crawl."""
    marked = C.mark_kept(C.landed_pages(search_pages.where("page_no >= 0")))
    state = (
        F.when(F.col("kept"), "kept")
        .when(F.col("page_no") == F.col("kept_pages"), "stop")
        .otherwise("after_stop")
    )
    known = crawls.select("crawl_id").distinct().withColumn("known_crawl", F.lit(True))
    return marked.join(known, "crawl_id", "left").select(
        "crawl_id",
        "page_no",
        F.col("n_copies").cast("long").alias("n_copies"),
        state.alias("state"),
        "ok",
        "n_cards",
        F.coalesce("known_crawl", F.lit(False)).alias("known_crawl"),
    )


def fetch_status_summary(search_pages: DataFrame, api_responses: DataFrame, detail_pages: DataFrame) -> DataFrame:
    """Rows per landed source and status code (copies once), NULL status a group."""
    parts = [
        ("search_pages", search_pages, ["crawl_id", "page_no"]),
        ("api_responses", api_responses, ["jobId"]),
        ("detail_pages", detail_pages, ["url"]),
    ]
    out = None
    for name, df, key in parts:
        counted = (
            df.select(*key, "status")
            .dropDuplicates(key)
            .groupBy("status")
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(name).alias("source"), "status", is_ok(F.col("status")).alias("ok"), "n_rows")
        )
        out = counted if out is None else out.unionByName(counted)
    return out


def posting_sightings(search_pages: DataFrame) -> DataFrame:
    """How often and where each job was seen across kept pages."""
    seen = C.kept_cards(search_pages)
    return seen.groupBy("jobId").agg(
        F.count(F.lit(1)).alias("n_sightings"),
        F.count_distinct("crawl_id", "page_no").alias("n_pages"),
        F.count_distinct("crawl_id").alias("n_crawls"),
        F.min(F.struct("crawl_id", "page_no", "card_pos")).alias("_first"),
        F.max("crawl_id").alias("last_crawl_id"),
    ).select(
        "jobId",
        "n_sightings",
        "n_pages",
        "n_crawls",
        F.col("_first.crawl_id").alias("first_crawl_id"),
        F.col("_first.page_no").alias("first_page_no"),
        F.col("_first.card_pos").alias("first_card_pos"),
        "last_crawl_id",
    )


def card_content_changes(search_pages: DataFrame) -> DataFrame:
    """Jobs whose card content differs between sightings, with the fields that changed."""
    versions = C.kept_cards(search_pages).select("jobId", *CARD_FIELDS_CHANGING).distinct()
    counts = versions.groupBy("jobId").agg(
        F.count(F.lit(1)).alias("n_versions"),
        *[F.count_distinct(F.struct(f)).alias(f"_{f}") for f in CARD_FIELDS_CHANGING],
    )
    changed = F.filter(
        F.array(*[F.when(F.col(f"_{f}") > 1, F.lit(f)) for f in sorted(CARD_FIELDS_CHANGING)]),
        lambda x: x.isNotNull(),
    )
    return counts.where(F.col("n_versions") >= 2).select("jobId", "n_versions", changed.alias("changed"))


def route_mix_by_company(postings: DataFrame) -> DataFrame:
    """New postings per card company by detail route."""
    r = F.col("route")
    return postings.groupBy("company").agg(
        F.count(F.lit(1)).alias("n_postings"),
        F.count(F.when(r == "api", 1)).alias("n_api"),
        F.count(F.when(r == "page", 1)).alias("n_page"),
        F.count(F.when(r == "none", 1)).alias("n_none"),
    )


def daily_new_postings_by_company(new_cards: DataFrame, crawls: DataFrame) -> DataFrame:
    """New postings per UTC day of the crawl that first saw them, and per company."""
    days = crawls.select("crawl_id", utc_date(F.col("started_at")).alias("day"))
    return (
        new_cards.join(days, "crawl_id", "left")
        .groupBy("day", "company")
        .agg(F.count(F.lit(1)).alias("n_postings"))
    )


def requirement_item_counts(postings: DataFrame) -> DataFrame:
    """Postings listing each requirement item (an item once per posting)."""
    items = postings.select("jobId", F.explode(F.array_distinct("requirements")).alias("item"))
    return items.groupBy("item").agg(F.count(F.lit(1)).alias("n_postings"))


def skill_mentions(postings: DataFrame) -> DataFrame:
    """Postings mentioning each case-folded skill of the card's skills snippet."""
    pieces = postings.where(F.col("skills").isNotNull()).select(
        "jobId", F.explode(F.split("skills", ",")).alias("piece")
    )
    pieces = pieces.select("jobId", strip_ws(F.col("piece")).alias("piece")).where(F.col("piece") != "")
    folded = pieces.select("jobId", fold.casefold(F.col("piece")).alias("skill")).distinct()
    return folded.groupBy("skill").agg(F.count(F.lit(1)).alias("n_postings"))


def location_posting_counts(postings: DataFrame) -> DataFrame:
    """New postings per card location and company, and how many got detail."""
    return postings.groupBy("location", "company").agg(
        F.count(F.lit(1)).alias("n_postings"),
        F.count(F.when(F.col("route") != "none", 1)).alias("n_with_detail"),
    )


def link_host(link):
    """Host of a link: after the first ``://`` up to ``/``, ``?``, ``#`` or ``:``, lower-cased."""
    return F.when(link.isNull(), F.lit(None)).when(~link.contains("://"), F.lit("")).otherwise(
        F.lower(F.regexp_extract(link, r"://([^/?#:]*)", 1))
    )


def apply_link_hosts(postings: DataFrame) -> DataFrame:
    """New postings per host of their apply link."""
    return postings.groupBy(link_host(F.col("applyLink")).alias("host")).agg(
        F.count(F.lit(1)).alias("n_postings"),
        F.count(F.when(F.col("applyLink") == F.col("applyUrl"), 1)).alias("n_same_as_card"),
    )


def title_family_counts(postings: DataFrame) -> DataFrame:
    """New postings per normalised title."""
    titled = postings.where(F.col("title").isNotNull()).withColumn("title_norm", fold.title_norm(F.col("title")))
    return titled.groupBy("title_norm").agg(
        F.count(F.lit(1)).alias("n_postings"),
        F.count_distinct("company").alias("n_companies"),
        F.min("title").alias("example"),
    )


def searches(crawls: DataFrame) -> DataFrame:
    """Each crawl with its normalised search: keywords and location."""
    return crawls.select(
        "crawl_id",
        "started_at",
        fold.search_norm(F.col("keywords")).alias("keywords_norm"),
        fold.search_norm(F.col("location")).alias("location_norm"),
    )


def search_terms_summary(crawls: DataFrame, stats: DataFrame) -> DataFrame:
    """Crawls, new postings and mean kept pages per normalised search."""
    s = searches(crawls).join(stats.select("crawl_id", "kept_pages", "n_new"), "crawl_id", "left")
    return s.groupBy("keywords_norm", "location_norm").agg(
        F.count(F.lit(1)).alias("n_crawls"),
        F.coalesce(F.sum("n_new"), F.lit(0)).cast("long").alias("n_new"),
        F.avg(F.coalesce("kept_pages", F.lit(0))).cast("double").alias("avg_pages"),
    )


def crawl_overlap(crawls: DataFrame, search_pages: DataFrame) -> DataFrame:
    """Per crawl: distinct jobs, those already seen by an earlier crawl of the same search, and that crawl."""
    s = searches(crawls)
    # A search is named by its smallest crawl id, since its location may be NULL and NULLs don't join.
    search = Window.partitionBy("keywords_norm", "location_norm")
    s = s.withColumn("search_id", F.min("crawl_id").over(search))
    order = Window.partitionBy("search_id").orderBy("started_at", "crawl_id")
    s = s.withColumn("prev_crawl_id", F.lag("crawl_id").over(order)).withColumn("seq", F.row_number().over(order))
    jobs = C.kept_cards(search_pages).select("crawl_id", "jobId").distinct()
    keyed = jobs.join(s.select("crawl_id", "search_id", "seq"), "crawl_id")
    # The first crawl (by search order) that saw each job within its search.
    first = keyed.groupBy("search_id", "jobId").agg(F.min("seq").alias("first_seq"))
    flagged = keyed.join(first, ["search_id", "jobId"]).withColumn(
        "repeat", F.col("seq") > F.col("first_seq")
    )
    per = flagged.groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("n_jobs"), F.count(F.when(F.col("repeat"), 1)).alias("n_repeat")
    )
    return s.join(per, "crawl_id", "left").select(
        "crawl_id",
        F.coalesce("n_jobs", F.lit(0)).cast("long").alias("n_jobs"),
        F.coalesce("n_repeat", F.lit(0)).cast("long").alias("n_repeat"),
        "prev_crawl_id",
    )


def requirement_cooccurrence(postings: DataFrame, min_support: int = 2) -> DataFrame:
    """Pairs of requirement items listed together, with the number of postings listing both.

    Pairs are formed within one posting (its own item list), never across
    postings, so the work is the sum of squares of list lengths.
    """
    items = postings.select(
        "jobId", F.array_sort(F.array_distinct(F.filter("requirements", lambda x: x != ""))).alias("items")
    ).where(F.size("items") >= 2)
    a = items.select("jobId", "items", F.posexplode("items").alias("ia", "item_a"))
    pairs = a.select("jobId", "item_a", F.explode(F.expr("slice(items, ia + 2, size(items))")).alias("item_b"))
    return (
        pairs.groupBy("item_a", "item_b")
        .agg(F.count(F.lit(1)).alias("n_postings"))
        .where(F.col("n_postings") >= min_support)
    )


def company_requirement_profile(postings: DataFrame, k: int = 5) -> DataFrame:
    """Per company, its k most listed requirement items (ties by item)."""
    items = postings.where(F.col("company").isNotNull()).select(
        "company", "jobId", F.explode(F.array_distinct(F.filter("requirements", lambda x: x != ""))).alias("item")
    )
    counts = items.groupBy("company", "item").agg(F.count(F.lit(1)).alias("n_postings"))
    rank = F.row_number().over(Window.partitionBy("company").orderBy(F.desc("n_postings"), F.asc("item")))
    return counts.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k).select(
        "company", "rank", "item", "n_postings"
    )


def detail_fetch_coverage(new_cards: DataFrame, crawls: DataFrame, api_responses: DataFrame, detail_pages: DataFrame) -> DataFrame:
    """Per UTC day of the first sighting: new postings and the shares with an ok API response, detail page and both."""
    fetched = is_ok(F.col("status"))
    api = api_responses.where(fetched).select("jobId").distinct().withColumn("_api", F.lit(1))
    pages = detail_pages.where(fetched & (F.col("url") != "")).select(F.col("url").alias("applyUrl")).distinct()
    days = crawls.select("crawl_id", utc_date(F.col("started_at")).alias("day"))
    new = new_cards.select("jobId", "crawl_id", "applyUrl").join(days, "crawl_id", "left")
    new = new.join(api, "jobId", "left").join(pages.withColumn("_page", F.lit(1)), "applyUrl", "left")
    api_ok, page_ok = F.coalesce("_api", F.lit(0)), F.coalesce("_page", F.lit(0))
    return new.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_new"),
        F.avg(api_ok).alias("api_share"),
        F.avg(page_ok).alias("page_share"),
        F.avg(api_ok * page_ok).alias("both_share"),
    )


def _filled_daily(records: DataFrame, source: str, fields: list[str]) -> DataFrame:
    """Per UTC day of ``fetched_at``: records, and how many have each field filled."""

    def filled(name: str):
        value = F.col(name)
        is_list = records.schema[name].dataType.typeName() == "array"
        return F.count(F.when(F.size(value) > 0 if is_list else value != "", 1))

    per_day = records.groupBy(utc_date(F.col("fetched_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.array(*[F.struct(F.lit(f).alias("field"), filled(f).alias("n")) for f in fields]).alias("_fields"),
    )
    return per_day.select("day", F.lit(source).alias("source"), "n_records", F.explode("_fields").alias("_f")).select(
        "day", "source", F.col("_f.field").alias("field"), "n_records", (F.col("_f.n") / F.col("n_records")).alias("share")
    )


def markup_drift_daily(search_pages: DataFrame, detail_pages: DataFrame, api_responses: DataFrame) -> DataFrame:
    """Per day, source and extracted field: the share of records with the field filled, and that of the day before.

    A share that drops from one day to the next shows that the site's markup changed.
    """
    cards = C.landed_pages(search_pages).select("fetched_at", F.explode("cards").alias("_card")).select("fetched_at", "_card.*")
    when = ("fetched_at",)
    daily = (
        _filled_daily(cards, "search_pages", C.CARD_COLS)
        .unionByName(_filled_daily(detail.parse_detail_pages(detail_pages, when), "detail_pages", ["description", "requirements"]))
        .unionByName(
            _filled_daily(detail.parse_api_responses(api_responses, when), "api_responses", ["description", "requirements", "applyLink"])
        )
    )
    days = Window.partitionBy("source", "field").orderBy("day")
    return daily.withColumn("prev_share", F.lag("share").over(days))


def listing_spells(crawls: DataFrame, search_pages: DataFrame) -> DataFrame:
    """Per search and job: each series of crawls that kept showing the job, and when it was found gone.

    Only a crawl that reached the end of its results (an ok page without cards) proves a job
    gone.  Two sightings belong to one spell when no such crawl of the search lies between them.
    """
    marked = C.mark_kept(C.landed_pages(search_pages.where(F.col("page_no") >= 0), ["jobId"]))
    complete = marked.where((F.col("page_no") == F.col("kept_pages")) & F.col("ok")).select("crawl_id", F.lit(1).alias("_complete"))
    order = Window.partitionBy("keywords_norm", "location_norm").orderBy("started_at", "crawl_id")
    # Read backwards, the crawls that follow are those met before: one step a crawl, where a frame that
    # reaches to the end starts anew for each crawl of the search.
    backwards = Window.partitionBy("keywords_norm", "location_norm").orderBy(F.desc("started_at"), F.desc("crawl_id"))
    later = backwards.rowsBetween(Window.unboundedPreceding, -1)
    done = F.col("_complete").isNotNull()
    facts = (
        searches(crawls)
        .join(complete, "crawl_id", "left")
        .withColumn("_upto", F.count("_complete").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .withColumn("_before", F.col("_upto") - done.cast("int"))
        .withColumn("_next_complete", F.last(F.when(done, F.col("started_at")), ignorenulls=True).over(later))
        .drop("_complete")
    )
    shown = marked.where("kept").select("crawl_id", F.explode("cards.jobId").alias("jobId")).where("jobId != ''").distinct()
    job = ["keywords_norm", "location_norm", "jobId"]
    sightings = Window.partitionBy(*job).orderBy("started_at", "crawl_id")
    gone_between = F.col("_before") > F.lag("_upto").over(sightings)
    seen = shown.join(facts, "crawl_id").withColumn("_starts", F.coalesce(gone_between, F.lit(True)).cast("int"))
    seen = seen.withColumn("spell", F.sum("_starts").over(sightings).cast("int"))
    return (
        seen.groupBy(*job, "spell")
        .agg(
            F.count(F.lit(1)).alias("n_crawls"),
            F.min("started_at").alias("opened_at"),
            F.max(F.struct("started_at", "crawl_id", "_next_complete")).alias("_last"),
        )
        .select(
            F.col("keywords_norm").alias("keywords"),
            F.col("location_norm").alias("location"),
            "jobId",
            "spell",
            "n_crawls",
            "opened_at",
            F.col("_last.started_at").alias("last_seen_at"),
            F.col("_last._next_complete").alias("closed_at"),
        )
    )


# Fetch outcomes per source and status, identical landed rows counted once.
FETCH_STATUS_SUMMARY_SQL = """
SELECT source, status, (status IS NOT NULL AND status NOT BETWEEN 400 AND 599) AS ok, count(*) AS n_rows
FROM (
  SELECT 'search_pages' AS source, status FROM (SELECT DISTINCT crawl_id, page_no, status FROM search_pages)
  UNION ALL SELECT 'api_responses', status FROM (SELECT DISTINCT jobId, status FROM api_responses)
  UNION ALL SELECT 'detail_pages', status FROM (SELECT DISTINCT url, status FROM detail_pages)
)
GROUP BY source, status
"""
