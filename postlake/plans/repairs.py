"""Put right what the publisher never looks at again: ids it failed to record, and details that came late or were read otherwise.

The publisher takes every job id once.  These jobs find published postings that need another
message, or none, and leave the rest alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.functions.text import is_ok
from postlake.operators import detail, ledger, wire
from postlake.operators.narrow import narrowed
from postlake.plans.publish import next_run_id, send_once, write_topic
from postlake.schemas import POSTING_FIELDS
from postlake.session import saved


def repair_seen_ledger(envelopes: DataFrame, seen_ids: DataFrame, ledger_path: str) -> DataFrame:
    """Add the ids that the topic carries but the ledger lacks, as one new run; return them.

    The ledger is ``seen_ids`` and the runs at ``ledger_path``, where the repair is written: repeated,
    it finds nothing to add.  Of each id, the time of its first message and the number of its messages are returned.
    """
    carried = wire.decode_postings(envelopes, extra=("timestamp",)).where(F.col("jobId").isNotNull())
    carried = saved(carried.groupBy("jobId").agg(F.min("timestamp").alias("first_sent"), F.count(F.lit(1)).alias("n_messages")), "carried-ids")
    seen = seen_ids.select("jobId", "run_id").unionByName(ledger.read_ledger(seen_ids.sparkSession, ledger_path))
    missing = saved(carried.join(narrowed(seen, "jobId", carried, "jobId"), "jobId", "left_anti"), "missing-ids")
    if not missing.isEmpty():
        ledger.write_run(missing, ledger_path, next_run_id(seen))
    return missing


def backfill_requirements(new_cards: DataFrame, api: DataFrame, pages: DataFrame, work: str) -> DataFrame:
    """Published postings whose requirements differ under the cascading rules, sent again with the new ones.

    Messages go to the topic files below ``work``; a repeated call with that folder replaces them.
    """
    new_cards = saved(new_cards, "published-cards")
    postings = detail.enrich_postings(new_cards, api, pages).withColumnRenamed("requirements", "old_requirements")
    cascaded = detail.cascade_requirements(new_cards, api, pages).select("jobId", "requirements")
    both = postings.join(cascaded, "jobId").where((F.col("route") != "none") & ~F.col("old_requirements").eqNullSafe(F.col("requirements")))
    changed = saved(both, "changed-requirements")
    write_topic(wire.encode_posting_messages(changed), f"{work}/topic", 1)
    return changed.select("jobId", "route", "old_requirements", "requirements")


def late_details(new_cards: DataFrame, search_pages: DataFrame, api: DataFrame, pages: DataFrame, grace: str) -> DataFrame:
    """Postings published without detail that all responses together give one: the nine fields, route and landed_at.

    A response is in time if it was fetched at most ``grace`` (an SQL interval) after the
    search page that first showed the posting.  ``landed_at`` is when the response used was fetched.
    """
    shown = search_pages.select("crawl_id", "page_no", F.col("fetched_at").alias("shown_at")).distinct()
    cards = saved(new_cards.join(shown, ["crawl_id", "page_no"]).withColumn("until", F.col("shown_at") + F.expr(f"INTERVAL {grace}")), "published-cards")
    # One row per response: copies are equal, and few are left after narrowing.
    api = saved(narrowed(api, "jobId", cards, "jobId").dropDuplicates(["jobId"]), "api-responses")
    pages = saved(narrowed(pages, "url", cards, "applyUrl").dropDuplicates(["url"]), "detail-pages")

    usable_api = detail.with_api_facts(api).where("api_ok and api_object").select("jobId", F.col("fetched_at").alias("api_at"))
    usable_page = pages.where(is_ok(F.col("status")) & (F.col("url") != "")).select(F.col("url").alias("applyUrl"), F.col("fetched_at").alias("page_at"))
    times = cards.select("jobId", "applyUrl", "until").join(usable_api, "jobId", "left").join(usable_page, "applyUrl", "left")
    in_time = F.coalesce(F.col("api_at") <= F.col("until"), F.lit(False)) | F.coalesce(F.col("page_at") <= F.col("until"), F.lit(False))
    late = saved(times.where(~in_time & F.coalesce("api_at", "page_at").isNotNull()).select("jobId", "api_at", "page_at"), "late-details")
    completed = detail.enrich_postings(cards.join(late, "jobId", "left_semi"), api, pages).join(late, "jobId")
    return completed.select(*POSTING_FIELDS, "route", F.when(F.col("route") == "api", F.col("api_at")).otherwise(F.col("page_at")).alias("landed_at"))


def publish_late_details(
    new_cards: DataFrame, search_pages: DataFrame, api: DataFrame, pages: DataFrame, work: str, grace: str = "1 hour"
) -> DataFrame:
    """Send postings again whose detail came late, each once over all calls with the same ``work`` folder; return those sent."""
    late = late_details(new_cards, search_pages, api, pages, grace)
    sent = send_once(late.withColumn("payload", wire.posting_payload(F.col("route"))), "jobId", work)
    return sent.select("jobId", "route", "landed_at", "description", "requirements", "applyLink")
