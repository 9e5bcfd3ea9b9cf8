"""Detail of new postings: route choice, API and page parsing, enrichment, variants.

The route is decided with native expressions (status tests and a strict JSON
object test).  HTML is parsed only for what a route needs: detail pages are
semi-joined with the links that need them and parsed once per distinct URL;
API descriptions are parsed only for rows routed to the API.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.functions import html
from postlake.functions.text import empty_list, first_nonempty, is_ok, object_ok, parse_object, text_requirements
from postlake.operators.cards import CARD_COLS
from postlake.operators.narrow import narrowed
from postlake.schemas import DETAIL_FACTS
from postlake.session import saved

# Heading phrases of the live rule and of the extended and cascading variants.
LIVE_HEADINGS = r"(?iu)requirements|qualifications"
EXTENDED_HEADINGS = r"(?iu)requirements|qualifications|what you will do|key responsibilities|what you bring"
API_FIELDS = "description variant, applyMethod variant, applyUrl variant"


def _as_string(v: Column) -> Column:
    """A variant's text when it holds a JSON string, else NULL."""
    return F.when(F.schema_of_variant(v) == F.lit("STRING"), F.variant_get(v, "$", "string"))


def unique_by(df: DataFrame, key: str) -> DataFrame:
    """One row per key of a table whose rows with equal keys are copies."""
    return df.dropDuplicates([key])


# ----------------------------------------------------------------------------- API responses


def with_api_facts(df: DataFrame) -> DataFrame:
    """Add ``api_ok``, ``api_object``, ``desc_html`` and ``api_apply_link`` from ``status``/``body``."""
    parsed = parse_object(F.col("body"), API_FIELDS)
    out = df.withColumn("_p", parsed)
    is_obj = object_ok(F.col("body"), F.col("_p"))
    method = F.col("_p")["applyMethod"]
    method_url = F.when(
        F.schema_of_variant(method).startswith("OBJECT"),
        _as_string(F.try_variant_get(method, "$.applyUrl", "variant")),
    )
    return (
        out.withColumn("api_ok", is_ok(F.col("status")))
        .withColumn("api_object", F.coalesce(is_obj, F.lit(False)))
        .withColumn("desc_html", F.when(F.col("api_object"), _as_string(F.col("_p")["description"])))
        .withColumn(
            "api_apply_link",
            F.when(F.col("api_object"), first_nonempty(method_url, _as_string(F.col("_p")["applyUrl"]))),
        )
        .drop("_p")
    )


def api_text(desc_html: Column) -> Column:
    """Description HTML as newline-joined text; ``''`` when there is none."""
    facts = html.fragment_facts(desc_html)
    return F.coalesce(F.array_join(facts["nodes"], "\n"), F.lit(""))


def parse_api_responses(api_responses: DataFrame, extra: tuple = ()) -> DataFrame:
    """Description text, bullet requirements and apply link of every usable API response, after its ``extra`` columns."""
    api = with_api_facts(unique_by(api_responses.select("jobId", "status", "body", *extra), "jobId"))
    usable = api.where(F.col("api_ok") & F.col("api_object"))
    text = usable.select("jobId", *extra, api_text(F.col("desc_html")).alias("description"), "api_apply_link")
    return text.select(
        "jobId",
        *extra,
        "description",
        text_requirements(F.col("description")).alias("requirements"),
        F.col("api_apply_link").alias("applyLink"),
    )


def classify_api_responses(api_responses: DataFrame) -> DataFrame:
    """Kind of each API response and whether it yields a description and apply link."""
    from postlake.functions.text import json_kind

    api = with_api_facts(unique_by(api_responses.select("jobId", "status", "body"), "jobId"))
    status = F.col("status")
    kind = (
        F.when(status.isNull(), "transport_failure")
        .when(status.between(400, 599), "http_error")
        .when(F.col("body").isNull(), "null_body")
        .when(F.col("api_object"), "object")
        .otherwise(json_kind(F.col("body")))
    )
    api = api.withColumn("kind", kind)
    is_object = F.col("kind") == "object"
    return api.select(
        "jobId",
        "status",
        "kind",
        (is_object & (F.coalesce(F.length("desc_html"), F.lit(0)) > 0)).alias("has_description"),
        F.when(is_object, F.col("api_apply_link")).alias("apply_link"),
    )


# Kind, description flag and apply link of each distinct API response, in plain SQL.
CLASSIFY_API_RESPONSES_SQL = """
WITH resp AS (SELECT DISTINCT jobId, status, body FROM api_responses),
typed AS (
  SELECT jobId, status, body, CASE WHEN json_valid(body) THEN json_type(body::JSON) END AS body_type
  FROM resp
),
kinds AS (
  SELECT jobId, status, body,
         CASE WHEN status IS NULL THEN 'transport_failure'
              WHEN status BETWEEN 400 AND 599 THEN 'http_error'
              WHEN body IS NULL THEN 'null_body'
              WHEN body_type = 'OBJECT' THEN 'object'
              WHEN body_type IS NOT NULL THEN 'not_object'
              ELSE 'bad_json' END AS kind
  FROM typed
),
objects AS (
  SELECT jobId, status, kind,
         CASE WHEN kind = 'object' THEN body::JSON END AS j
  FROM kinds
)
SELECT jobId, status, kind,
       kind = 'object' AND coalesce(json_type(j, '$.description') = 'VARCHAR' AND length(j->>'$.description') > 0, false)
         AS has_description,
       CASE WHEN kind = 'object' THEN coalesce(
         CASE WHEN json_type(j, '$.applyMethod') = 'OBJECT' AND json_type(j, '$.applyMethod.applyUrl') = 'VARCHAR'
              THEN nullif(j->>'$.applyMethod.applyUrl', '') END,
         CASE WHEN json_type(j, '$.applyUrl') = 'VARCHAR' THEN nullif(j->>'$.applyUrl', '') END) END AS apply_link
FROM objects
"""


# ----------------------------------------------------------------------------- detail pages


def heading_items(facts: Column, pattern: str) -> Column:
    """Items of the first heading whose raw text matches, ``[]`` if it has no list or none matches."""
    first = F.get(F.filter(facts["headings"], lambda h: h["raw"].rlike(pattern)), 0)
    return F.coalesce(first["items"], empty_list())


def page_description(facts: Column) -> Column:
    return F.coalesce(F.array_join(facts["nodes"], "\n"), F.lit(""))


def page_apply_link(facts: Column, url: Column) -> Column:
    """The apply button's href; the URL when there is no button or it has no href."""
    return F.coalesce(facts["button_href"], url)


def parse_detail_pages(detail_pages: DataFrame, extra: tuple = ()) -> DataFrame:
    """Description, requirement items and apply link of every fetched detail page, after its ``extra`` columns."""
    pages = unique_by(detail_pages.select("url", "status", "html", *extra), "url")
    pages = pages.where(is_ok(F.col("status")) & F.col("html").isNotNull())
    facts = pages.select("url", *extra, html.page_facts(F.col("html")).alias("f"))
    return facts.select(
        "url",
        *extra,
        page_description(F.col("f")).alias("description"),
        heading_items(F.col("f"), LIVE_HEADINGS).alias("requirements"),
        page_apply_link(F.col("f"), F.col("url")).alias("applyLink"),
    )


def _needed_pages(detail_pages: DataFrame, links: DataFrame) -> DataFrame:
    """Distinct detail pages whose URL is among ``links.applyUrl``, with ``page_ok`` and the facts of ok pages.

    Each page is parsed here, before joins, so that cards sharing a link share the parse and
    no HTML is shuffled to them.
    """
    pages = unique_by(detail_pages.select("url", "status", "html"), "url")
    wanted = links.select(F.col("applyUrl").alias("url")).distinct()
    pages = pages.join(wanted, "url", "left_semi")
    return pages.select(
        "url",
        F.lit(True).alias("has_page_row"),
        F.col("status").alias("page_status"),
        is_ok(F.col("status")).alias("page_ok"),
        html.page_facts(F.when(is_ok(F.col("status")), F.col("html"))).alias("page"),
    )


# ----------------------------------------------------------------------------- routing


def _has_link(c: Column) -> Column:
    return c.isNotNull() & (c != F.lit(""))


def routed(new_cards: DataFrame, api_responses: DataFrame, detail_pages: DataFrame) -> DataFrame:
    """New cards with their fetch facts and ``route`` (api, page or none).

    Both response tables hold all that was ever fetched; they are narrowed to the new cards
    before anything else.  API rows are joined by jobId (both sides one row per id).  Only cards that
    do not take the API route and have a link are joined with detail pages, so
    NULL and empty links never meet in one join partition.
    """
    new_cards = saved(new_cards, "new-cards")
    api_responses = narrowed(api_responses.select("jobId", "status", "body"), "jobId", new_cards, "jobId")
    detail_pages = narrowed(detail_pages.select("url", "status", "html"), "url", new_cards, "applyUrl")
    api = unique_by(api_responses, "jobId").withColumn("has_api_row", F.lit(True))
    with_api = with_api_facts(new_cards.join(api, "jobId", "left")).withColumnRenamed("status", "api_status")
    api_route = F.col("api_ok") & F.col("api_object")
    with_api = with_api.withColumn("has_api_row", F.coalesce(F.col("has_api_row"), F.lit(False)))
    needs_page = ~api_route & _has_link(F.col("applyUrl"))
    candidates = with_api.where(needs_page)
    others = with_api.where(~needs_page)
    pages = _needed_pages(detail_pages, candidates)
    paged = candidates.join(pages, candidates["applyUrl"] == pages["url"], "left").drop("url")
    paged = paged.withColumn("has_page_row", F.coalesce("has_page_row", F.lit(False)))
    others = (
        others.withColumn("page_status", F.lit(None).cast("int"))
        .withColumn("page_ok", F.lit(None).cast("boolean"))
        .withColumn("page", F.lit(None).cast(DETAIL_FACTS))
        .withColumn("has_page_row", F.lit(False))
    )
    both = paged.unionByName(others)
    route = (
        F.when(F.col("api_ok") & F.col("api_object"), "api")
        .when(_has_link(F.col("applyUrl")) & F.coalesce(F.col("page_ok"), F.lit(False)), "page")
        .otherwise("none")
    )
    return both.withColumn("route", route)


def route_detail(new_cards: DataFrame, api_responses: DataFrame, detail_pages: DataFrame) -> DataFrame:
    return routed(new_cards, api_responses, detail_pages).select("jobId", "route")


def detail_retry_candidates(new_cards: DataFrame, api_responses: DataFrame, detail_pages: DataFrame) -> DataFrame:
    """Postings without detail, with the fetch outcomes that left them without it."""
    r = routed(new_cards, api_responses, detail_pages).where(F.col("route") == "none")
    return r.select(
        "jobId",
        "has_api_row",
        "api_status",
        "has_page_row",
        "page_status",
        (F.coalesce(F.col("api_ok"), F.lit(False)) & F.col("api_object")).alias("api_body_object"),
    )


def enrich_postings(new_cards: DataFrame, api_responses: DataFrame, detail_pages: DataFrame) -> DataFrame:
    """Each new card with its detail by route: the nine posting fields and ``route``."""
    r = routed(new_cards, api_responses, detail_pages)
    is_api = F.col("route") == "api"
    is_page = (F.col("route") == "page") & F.col("page").isNotNull()
    # Only descriptions that the route needs are parsed: the masked input is NULL elsewhere.
    r = r.withColumn("_api_text", api_text(F.when(is_api, F.col("desc_html"))))
    description = F.when(is_api, F.col("_api_text")).when(is_page, page_description(F.col("page")))
    requirements = F.when(is_api, text_requirements(F.col("_api_text"))).when(
        is_page, heading_items(F.col("page"), LIVE_HEADINGS)
    )
    apply_link = F.when(is_api, F.col("api_apply_link")).when(is_page, page_apply_link(F.col("page"), F.col("applyUrl")))
    return r.select(
        *CARD_COLS,
        description.alias("description"),
        requirements.alias("requirements"),
        apply_link.alias("applyLink"),
        "route",
    )


# ----------------------------------------------------------------------------- variants


def page_detail_extended(new_cards: DataFrame, detail_pages: DataFrame) -> DataFrame:
    """The extended page rule: five heading phrases, first-list fallback, non-NULL defaults."""
    link = F.col("applyUrl")
    new_cards = saved(new_cards, "new-cards")
    candidates = new_cards.where(_has_link(link))
    detail_pages = narrowed(detail_pages.select("url", "status", "html"), "url", candidates, "applyUrl")
    pages = _needed_pages(detail_pages, candidates)
    joined = candidates.join(pages, candidates["applyUrl"] == pages["url"], "left").drop("url")
    usable = F.col("page").isNotNull()
    by_heading = heading_items(F.col("page"), EXTENDED_HEADINGS)
    reqs = F.when(F.size(by_heading) > 0, by_heading).otherwise(F.coalesce(F.col("page")["first_list"], empty_list()))
    with_page = joined.select(
        "jobId",
        F.when(usable, page_description(F.col("page"))).otherwise(F.lit("")).alias("description"),
        F.when(usable, reqs).otherwise(empty_list()).alias("requirements"),
        F.when(usable, page_apply_link(F.col("page"), link)).otherwise(link).alias("applyLink"),
    )
    without = new_cards.where(~_has_link(link)).select(
        "jobId", F.lit("").alias("description"), empty_list().alias("requirements"), F.lit(None).cast("string").alias("applyLink")
    )
    return with_page.unionByName(without)


def resolve_apply_links(cards: DataFrame, detail_pages: DataFrame) -> DataFrame:
    """For every distinct card link, the apply-button target on its page, else the link."""
    links = cards.where(_has_link(F.col("applyUrl"))).select("applyUrl").distinct()
    pages = _needed_pages(detail_pages, links)
    joined = links.join(pages, links["applyUrl"] == pages["url"], "left").drop("url")
    return joined.select("applyUrl", F.coalesce(F.col("page.button_href"), F.col("applyUrl")).alias("applyLink"))


def _cascade_headings(facts: Column) -> Column:
    """Items of the first heading (tight text, five phrases) that has a following list."""
    hit = F.filter(facts["headings"], lambda h: h["tight"].rlike(EXTENDED_HEADINGS) & h["items"].isNotNull())
    return F.coalesce(F.get(hit, 0)["items"], empty_list())


def _first_nonempty_list(*lists: Column) -> Column:
    return F.coalesce(F.get(F.filter(F.array(*lists), lambda a: F.size(a) > 0), 0), empty_list())


def cascade_requirements(new_cards: DataFrame, api_responses: DataFrame, detail_pages: DataFrame) -> DataFrame:
    """The cascading variant: first non-empty of text bullets, heading lists and first list."""
    r = routed(new_cards, api_responses, detail_pages)
    is_api = F.col("route") == "api"
    is_page = (F.col("route") == "page") & F.col("page").isNotNull()
    r = r.withColumn("_af", html.fragment_facts(F.when(is_api, F.coalesce(F.col("desc_html"), F.lit("")))))
    api_desc = F.coalesce(F.array_join(F.col("_af")["nodes"], "\n"), F.lit(""))
    api_reqs = _first_nonempty_list(
        text_requirements(api_desc),
        _cascade_headings(F.col("_af")),
        F.coalesce(F.col("_af")["first_list"], empty_list()),
    )
    page_reqs = _first_nonempty_list(
        _cascade_headings(F.col("page")), F.coalesce(F.col("page")["first_list"], empty_list())
    )
    return r.select(
        "jobId",
        "route",
        F.when(is_api, api_desc).when(is_page, page_description(F.col("page"))).alias("description"),
        F.when(is_api, api_reqs).when(is_page, page_reqs).alias("requirements"),
        F.when(is_api, F.col("api_apply_link"))
        .when(is_page, page_apply_link(F.col("page"), F.col("applyUrl")))
        .alias("applyLink"),
    )
