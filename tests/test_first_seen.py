"""First-seen streams over several micro-batches, with a stop and a restart in between."""

from __future__ import annotations

import datetime as dt

from postlake.operators import cards, feeds
from postlake.schemas import FEEDS, SEARCH_PAGES
from postlake.streaming import first_seen
from tests.test_cards import card, pages_df

DAY = [dt.datetime(2026, 1, d, tzinfo=dt.timezone.utc) for d in range(1, 9)]


def test_cards_are_put_out_once_over_batches_and_restarts(spark, tmp_path):
    landed, work = str(tmp_path / "pages"), str(tmp_path / "work")

    def land(crawl, ids):
        html = "".join(card(f"urn:x:{i}", title=f"{crawl}") for i in ids)
        pages_df(spark, [(crawl, 0, 200, html)]).coalesce(1).write.mode("append").parquet(landed)

    def run():
        first_seen.start_first_seen(first_seen.pages_stream(spark, landed, max_files=1), work, f"{work}/_checkpoint")
        return sorted((r.jobId, r.crawl_id, r.title) for r in first_seen.read_first_seen(spark, work).collect())

    land(1, ["1", "2", "2"])
    land(2, ["2", "3", ""])
    first = [("", 2, "2"), ("1", 1, "1"), ("2", 1, "1"), ("3", 2, "2")]
    assert run() == first
    assert run() == first
    land(3, ["3", "4"])
    assert run() == sorted([*first, ("4", 3, "3")])


def test_pages_of_a_crawl_may_land_in_any_batches(spark, tmp_path):
    """Late, repeated, failed and missing pages over several micro-batches end as one batch over all of them."""
    landed, work = str(tmp_path / "pages"), str(tmp_path / "work")
    pages = [
        (1, 2, 200, "c"), (1, 0, 200, "a"), (2, 0, 200, "b"), (1, 0, 200, "a"), (1, 1, 200, "bd"), (2, 1, 500, "x"), (2, 2, 200, "y"),
        (3, 1, 200, "z"), (1, 3, 200, ""), (1, 4, 200, "w"), (4, 0, 200, "ae"), (4, 1, 200, "f"),
    ]
    for crawl, page, status, ids in pages:
        html = "".join(card(f"urn:x:{i}", title=f"{crawl}-{page}") for i in ids)
        pages_df(spark, [(crawl, page, status, html)]).coalesce(1).write.mode("append").parquet(landed)
        first_seen.start_first_seen(first_seen.pages_stream(spark, landed), work, f"{work}/_checkpoint")
    got = {r.jobId: r.title for r in first_seen.read_first_seen(spark, work).collect()}
    every = cards.first_sightings(spark.read.schema(SEARCH_PAGES).parquet(landed)).collect()
    assert set(got) == {r.jobId for r in every} == set("abcdef")
    # "b" of the second crawl came before page 1 of the first one.
    assert got == {r.jobId: r.title for r in every} | {"b": "2-0"}


def test_a_batch_reads_nothing_of_earlier_ones(spark, tmp_path):
    """What was seen is in the state store: without their earlier output the queries go on as before."""
    landed, work = str(tmp_path / "pages"), str(tmp_path / "work")
    seen = []
    for crawl, ids in enumerate(["ab", "bc", "cad"]):
        html = "".join(card(f"urn:x:{i}") for i in ids)
        pages_df(spark, [(crawl, 0, 200, html)]).coalesce(1).write.mode("append").parquet(landed)
        pages = first_seen.pages_stream(spark, landed)
        first_seen._start_cards(pages, work, f"{work}/_checkpoint", lambda batch, _: seen.append({r.jobId for r in batch.collect()}), True)
    assert [ids for ids in seen if ids] == [{"a", "b"}, {"c"}, {"d"}]


def test_feed_links_are_put_out_once_over_batches_and_restarts(spark, tmp_path):
    landed, work = str(tmp_path / "feeds"), str(tmp_path / "work")

    def land(poll, *links):
        items = "".join(f"<item><title>{poll}-{i}</title><link>http://a/{link}</link></item>" for i, link in enumerate(links))
        rows = [(poll, DAY[poll], f"<rss><channel>{items}<item><title>no link</title></item></channel></rss>")]
        spark.createDataFrame(rows, FEEDS).coalesce(1).write.mode("append").parquet(landed)

    def run():
        first_seen.start_feed_first_seen(first_seen.feeds_stream(spark, landed, max_files=1), work, f"{work}/_checkpoint")
        return sorted(map(tuple, first_seen.read_feed_first_seen(spark, work).collect()))

    def batch():
        return sorted(map(tuple, feeds.publish_feed_postings(spark.read.schema(FEEDS).parquet(landed)).collect()))

    land(1, "x", "x", "y")
    land(2, "y", "z")
    assert run() == batch()
    assert [r[1] for r in run()] == ["1-0", "1-2", "2-1"]
    land(3, "x", "w", "z")
    land(4, "w")
    assert run() == batch()
    assert [r[1] for r in run()] == ["3-1", "1-0", "1-2", "2-1"]
