"""Runnable jobs over a folder of landed tables: each takes ``(spark, folder)`` and returns a DataFrame.

These are the entry points a scheduler or a notebook calls.  Jobs that write
(bronze, archive, ledger, topic) write below a fresh folder in the session's
shared folder (``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.operators import archive, bronze, cards, catalogue, crawl_plan, detail, feeds, ledger, matching, reports, search, similarity, topic, wire
from postlake.plans import publish, repairs
from postlake.session import new_work_dir, saved
from postlake.sources import tables as T
from postlake.streaming import alerts, first_seen
from postlake.streaming import topic as topic_streams


def _new_cards(spark: SparkSession, folder: str) -> DataFrame:
    return cards.drop_seen_cards(T.search_pages(spark, folder), T.seen_ids(spark, folder))


def _postings(spark: SparkSession, folder: str) -> DataFrame:
    return detail.enrich_postings(
        _new_cards(spark, folder), T.api_responses(spark, folder), T.detail_pages(spark, folder)
    )


# ----------------------------------------------------------------------------- cards and crawls


def extract_cards(spark, folder):
    return cards.extract_cards(T.search_pages(spark, folder))


def crawl_prefix(spark, folder):
    return cards.crawl_prefix(T.search_pages(spark, folder))


def first_sightings(spark, folder):
    return cards.first_sightings(T.search_pages(spark, folder))


def drop_seen_cards(spark, folder):
    return _new_cards(spark, folder)


def crawl_stats(spark, folder):
    return reports.crawl_stats(T.crawls(spark, folder), T.search_pages(spark, folder), T.seen_ids(spark, folder))


def page_audit(spark, folder):
    """Pages that aren't used are also listed in a quarantine table."""
    audit = saved(reports.page_audit(T.crawls(spark, folder), T.search_pages(spark, folder)), "page-audit")
    saved(audit.where("state != 'kept'"), "page-quarantine")
    return audit


def fetch_status_summary(spark, folder):
    return reports.fetch_status_summary(
        T.search_pages(spark, folder), T.api_responses(spark, folder), T.detail_pages(spark, folder)
    )


def posting_sightings(spark, folder):
    return reports.posting_sightings(T.search_pages(spark, folder))


def card_content_changes(spark, folder):
    return reports.card_content_changes(T.search_pages(spark, folder))


def crawl_overlap(spark, folder):
    return reports.crawl_overlap(T.crawls(spark, folder), T.search_pages(spark, folder))


def search_terms_summary(spark, folder):
    stats = crawl_stats(spark, folder)
    return reports.search_terms_summary(T.crawls(spark, folder), stats)


def choose_searches(spark, folder):
    return crawl_plan.choose_searches(T.crawls(spark, folder), T.search_pages(spark, folder))


def listing_spells(spark, folder):
    return reports.listing_spells(T.crawls(spark, folder), T.search_pages(spark, folder))


def markup_drift_daily(spark, folder):
    return reports.markup_drift_daily(
        T.search_pages(spark, folder), T.detail_pages(spark, folder), T.api_responses(spark, folder)
    )


# ----------------------------------------------------------------------------- detail


def route_detail(spark, folder):
    return detail.route_detail(_new_cards(spark, folder), T.api_responses(spark, folder), T.detail_pages(spark, folder))


def parse_detail_pages(spark, folder):
    return detail.parse_detail_pages(T.detail_pages(spark, folder))


def parse_api_responses(spark, folder):
    return detail.parse_api_responses(T.api_responses(spark, folder))


def classify_api_responses(spark, folder):
    return detail.classify_api_responses(T.api_responses(spark, folder))


def enrich_postings(spark, folder):
    return _postings(spark, folder)


def detail_retry_candidates(spark, folder):
    return detail.detail_retry_candidates(
        _new_cards(spark, folder), T.api_responses(spark, folder), T.detail_pages(spark, folder)
    )


def detail_fetch_coverage(spark, folder):
    return reports.detail_fetch_coverage(
        _new_cards(spark, folder), T.crawls(spark, folder), T.api_responses(spark, folder), T.detail_pages(spark, folder)
    )


def page_detail_extended(spark, folder):
    return detail.page_detail_extended(_new_cards(spark, folder), T.detail_pages(spark, folder))


def resolve_apply_links(spark, folder):
    return detail.resolve_apply_links(cards.extract_cards(T.search_pages(spark, folder)), T.detail_pages(spark, folder))


def cascade_requirements(spark, folder):
    return detail.cascade_requirements(
        _new_cards(spark, folder), T.api_responses(spark, folder), T.detail_pages(spark, folder)
    )


# ----------------------------------------------------------------------------- reports over new postings


def route_mix_by_company(spark, folder):
    return reports.route_mix_by_company(_postings(spark, folder))


def daily_new_postings_by_company(spark, folder):
    return reports.daily_new_postings_by_company(_new_cards(spark, folder), T.crawls(spark, folder))


def requirement_item_counts(spark, folder):
    return reports.requirement_item_counts(_postings(spark, folder))


def skill_mentions(spark, folder):
    return reports.skill_mentions(_postings(spark, folder))


def location_posting_counts(spark, folder):
    return reports.location_posting_counts(_postings(spark, folder))


def apply_link_hosts(spark, folder):
    return reports.apply_link_hosts(_postings(spark, folder))


def title_family_counts(spark, folder):
    return reports.title_family_counts(_postings(spark, folder))


def requirement_cooccurrence(spark, folder):
    return reports.requirement_cooccurrence(_postings(spark, folder))


def company_requirement_profile(spark, folder):
    return reports.company_requirement_profile(_postings(spark, folder))


def encode_posting_messages(spark, folder):
    return wire.encode_posting_messages(_postings(spark, folder))


# ----------------------------------------------------------------------------- the topic


def read_topic(spark, folder):
    return topic.read_topic(T.envelopes(spark, folder))


def decode_postings(spark, folder):
    return wire.decode_postings(T.envelopes(spark, folder))


def quarantine_bad_messages(spark, folder):
    """The bad messages are kept whole in a side table, from which they can be replayed."""
    bad = saved(wire.quarantine_bad_messages(T.envelopes(spark, folder)), "quarantine")
    return bad.select("topic", "partition", "offset", "reason")


def decode_feed_messages(spark, folder):
    return wire.decode_feed_messages(T.envelopes(spark, folder))


def topic_partition_offsets(spark, folder):
    return topic.topic_partition_offsets(T.envelopes(spark, folder))


def topic_replay_duplicates(spark, folder):
    return topic.topic_replay_duplicates(T.envelopes(spark, folder))


def late_messages(spark, folder):
    return topic.late_messages(T.envelopes(spark, folder))


def posting_versions(spark, folder, table=None):
    """Merge the landed messages into the history table ``table`` (a new one by default) and return it."""
    return topic.merge_posting_versions(T.envelopes(spark, folder), table or new_work_dir(spark, "posting-history"))


def latest_posting_per_job(spark, folder, table=None):
    """Merge the landed messages into the current table ``table`` (a new one by default) and return it."""
    return topic.merge_latest_postings(T.envelopes(spark, folder), table or new_work_dir(spark, "current-postings"))


def company_name_variants(spark, folder):
    return topic.company_name_variants(T.envelopes(spark, folder))


def approx_distinct_jobs_daily(spark, folder):
    return topic.approx_distinct_jobs_daily(T.envelopes(spark, folder))


def approx_top_requirements(spark, folder):
    return topic.approx_top_requirements(T.envelopes(spark, folder))


def description_length_quantiles(spark, folder):
    return topic.description_length_quantiles(T.envelopes(spark, folder))


def near_duplicate_postings(spark, folder):
    return similarity.near_duplicate_postings(topic.latest_posting_per_job(T.envelopes(spark, folder)))


def repost_clusters(spark, folder):
    return similarity.repost_clusters(topic.latest_posting_per_job(T.envelopes(spark, folder)))


def search_postings(spark, folder):
    searches = reports.searches(T.crawls(spark, folder)).select(F.col("keywords_norm").alias("keywords"))
    return search.search_postings(topic.latest_posting_per_job(T.envelopes(spark, folder)), searches)


def tag_posting_skills(spark, folder):
    return search.tag_posting_skills(topic.latest_posting_per_job(T.envelopes(spark, folder)))


# ----------------------------------------------------------------------------- bronze and archive


def ingest_bronze(spark, folder):
    path = new_work_dir(spark, "bronze")
    return bronze.ingest_bronze(spark, T.envelopes(spark, folder), path)


def read_bronze_typed(spark, folder):
    path = new_work_dir(spark, "bronze")
    bronze.write_bronze(bronze.to_bronze_rows(T.envelopes(spark, folder), bronze.clock_now()), path)
    return bronze.read_bronze(spark, path)


def company_posting_totals(spark, folder):
    return bronze.company_posting_totals(ingest_bronze(spark, folder))


def compact_bronze(spark, folder):
    """Load the topic as a stream, whose tasks each leave a file per company, then compact the table."""
    work = new_work_dir(spark, "bronze")
    topic_streams.start_bronze_ingest(_topic_stream(spark, folder), f"{work}/streamed", f"{work}/_checkpoint")
    return bronze.compact_bronze(spark, f"{work}/streamed", f"{work}/table")


def archive_topic_messages(spark, folder, work=None):
    """Archive the messages that no earlier call with the same ``work`` folder took (a fresh one by default)."""
    work = work or new_work_dir(spark, "archive")
    topic_streams.start_archive(_topic_stream(spark, folder), f"{work}/messages", f"{work}/_checkpoint")
    return archive.read_archive(spark, f"{work}/messages")


def export_archive_files(spark, folder):
    base = new_work_dir(spark, "archive-files")
    rows = archive.archive_rows(T.envelopes(spark, folder), bronze.clock_now())
    return archive.export_archive_files(rows, base)


def rebuild_bronze_from_archive(spark, folder):
    path = new_work_dir(spark, "archive")
    clock = bronze.clock_now()
    archive.write_archive(archive.archive_rows(T.envelopes(spark, folder), clock), path)
    target = f"{new_work_dir(spark, 'bronze-rebuilt')}/bronze"
    return archive.rebuild_bronze(spark, path, target, clock)


# ----------------------------------------------------------------------------- ledger and publishing


def export_seen_ledger(spark, folder):
    path = f"{new_work_dir(spark, 'ledger-file')}/seen_jobs.json"
    ledger.export_seen_ledger(spark, T.seen_ids(spark, folder), path)
    return ledger.import_seen_ledger(spark, path)


def seen_ledger_audit(spark, folder):
    return ledger.seen_ledger_audit(T.seen_ids(spark, folder))


def ledger_growth_by_run(spark, folder):
    return ledger.ledger_growth_by_run(T.seen_ids(spark, folder))


def republish_lost_postings(spark, folder):
    return publish.republish_lost_postings(
        T.search_pages(spark, folder),
        T.api_responses(spark, folder),
        T.detail_pages(spark, folder),
        T.seen_ids(spark, folder),
        T.envelopes(spark, folder),
        new_work_dir(spark, "republish"),
    )


def publish_new_postings(spark, folder):
    work = new_work_dir(spark, "publish")
    return publish.publish_new_postings(
        spark,
        T.search_pages(spark, folder),
        T.api_responses(spark, folder),
        T.detail_pages(spark, folder),
        T.seen_ids(spark, folder),
        f"{work}/topic",
        f"{work}/ledger",
    ).select("jobId", "payload")


def merge_seen_ledger(spark, folder):
    seen = T.seen_ids(spark, folder)
    postings = _postings(spark, folder)
    run_id = publish.next_run_id(seen)
    return ledger.merge_run(seen, postings.select("jobId"), f"{new_work_dir(spark, 'ledger')}/ids", run_id)


def hourly_incremental_run(spark, folder, work=None):
    """Publish, archive and load what landed since the last call with the same ``work`` folder (a fresh one by default)."""
    work = work or new_work_dir(spark, "hourly")
    return publish.hourly_runs(
        spark,
        T.search_pages(spark, folder),
        T.api_responses(spark, folder),
        T.detail_pages(spark, folder),
        T.seen_ids(spark, folder),
        work,
    )


def repair_seen_ledger(spark, folder, ledger_path=None):
    """Add ids that only the topic has to the ledger at ``ledger_path`` (a new one by default), beside the landed one."""
    path = ledger_path or f"{new_work_dir(spark, 'ledger')}/ids"
    return repairs.repair_seen_ledger(T.envelopes(spark, folder), T.seen_ids(spark, folder), path)


def backfill_requirements(spark, folder):
    work = new_work_dir(spark, "backfill")
    return repairs.backfill_requirements(_new_cards(spark, folder), T.api_responses(spark, folder), T.detail_pages(spark, folder), work)


def publish_late_details(spark, folder, work=None):
    """Send postings whose detail came late and that no earlier call with the same ``work`` folder sent."""
    return repairs.publish_late_details(
        _new_cards(spark, folder),
        T.search_pages(spark, folder),
        T.api_responses(spark, folder),
        T.detail_pages(spark, folder),
        work or new_work_dir(spark, "late-details"),
    )


def posting_catalogue(spark, folder, table=None):
    """Replace the catalogue at ``table`` (a new one by default) by one of all jobs known now."""
    rows = catalogue.posting_catalogue(T.envelopes(spark, folder), T.search_pages(spark, folder), T.board_feeds(spark, folder))
    return catalogue.write_catalogue(spark, rows, table or new_work_dir(spark, "catalogue"))


def topic_field_census(spark, folder):
    return catalogue.topic_field_census(T.envelopes(spark, folder))


def skill_demand_weekly(spark, folder):
    return catalogue.skill_demand_weekly(T.envelopes(spark, folder))


# ----------------------------------------------------------------------------- feeds


def extract_feed_items(spark, folder):
    return feeds.extract_feed_items(T.feeds(spark, folder)).drop("_fetched_ts")


def publish_feed_postings(spark, folder, work=None):
    """Send the feed postings that no earlier call with the same ``work`` folder sent (a fresh one by default)."""
    return publish.publish_feed_postings(T.feeds(spark, folder), work or new_work_dir(spark, "feed-publish"))


def feed_item_lifetimes(spark, folder):
    return feeds.feed_item_lifetimes(T.feeds(spark, folder))


def match_feed_postings(spark, folder):
    return matching.match_feed_postings(T.feeds(spark, folder), T.envelopes(spark, folder))


def feed_card_overlap(spark, folder):
    return feeds.feed_card_overlap(T.board_feeds(spark, folder), T.search_pages(spark, folder))


# ----------------------------------------------------------------------------- streaming


def _landed(spark, folder, table):
    """Where a stream finds a table: the table's own folder of files, or its one file in the landed folder."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{table}.parquet")
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return path.toString(), None
    return folder, f"{table}.parquet"


def _topic_stream(spark, folder, topic=wire.DEFAULT_TOPIC):
    source, glob = _landed(spark, folder, "envelopes")
    return topic_streams.topic_stream(spark, source, topic=topic, glob=glob)


def stream_bronze_ingest(spark, folder):
    work = new_work_dir(spark, "stream-bronze")
    topic_streams.start_bronze_ingest(_topic_stream(spark, folder), f"{work}/bronze", f"{work}/_checkpoint")
    return topic_streams.read_streamed_bronze(spark, f"{work}/bronze")


def stream_quarantine_bad_messages(spark, folder):
    work = new_work_dir(spark, "stream-quarantine")
    stream = _topic_stream(spark, folder)
    topic_streams.start_bronze_ingest(stream, f"{work}/bronze", f"{work}/_checkpoint", quarantine_path=f"{work}/quarantine")
    return topic_streams.read_quarantine(spark, f"{work}/quarantine").select("topic", "partition", "offset", "reason")


def stream_company_counts(spark, folder):
    work = new_work_dir(spark, "stream-company-counts")
    topic_streams.start_company_counts(_topic_stream(spark, folder), f"{work}/changes", f"{work}/_checkpoint")
    return topic_streams.company_counts(spark, f"{work}/changes")


def stream_hourly_message_counts(spark, folder):
    work = new_work_dir(spark, "stream-hourly")
    topic_streams.start_hourly_counts(_topic_stream(spark, folder, topic=None), f"{work}/changes", f"{work}/_checkpoint")
    return topic_streams.hourly_counts(spark, f"{work}/changes")


def stream_first_seen(spark, folder):
    work = new_work_dir(spark, "stream-first-seen")
    source, glob = _landed(spark, folder, "search_pages")
    stream = first_seen.pages_stream(spark, source, glob=glob)
    first_seen.start_first_seen(stream, work, f"{work}/_checkpoint")
    return first_seen.read_first_seen(spark, work)


def stream_publish_new_postings(spark, folder):
    work = new_work_dir(spark, "stream-publish")
    source, glob = _landed(spark, folder, "search_pages")
    stream = first_seen.pages_stream(spark, source, glob=glob)
    first_seen.start_publisher(
        stream,
        work,
        f"{work}/_checkpoint",
        lambda: T.api_responses(spark, folder),
        lambda: T.detail_pages(spark, folder),
        T.seen_ids(spark, folder),
    )
    return first_seen.read_published(spark, work)


def stream_feed_first_seen(spark, folder):
    work = new_work_dir(spark, "stream-feeds")
    source, glob = _landed(spark, folder, "feeds")
    stream = first_seen.feeds_stream(spark, source, glob=glob)
    first_seen.start_feed_first_seen(stream, work, f"{work}/_checkpoint")
    return first_seen.read_feed_first_seen(spark, work)


def stream_search_alerts(spark, folder):
    work = new_work_dir(spark, "stream-alerts")
    searches = reports.searches(T.crawls(spark, folder)).selectExpr("keywords_norm AS keywords", "location_norm AS location")
    alerts.start_alerts(_topic_stream(spark, folder), searches, f"{work}/alerts", f"{work}/_checkpoint")
    return alerts.read_alerts(spark, f"{work}/alerts")
