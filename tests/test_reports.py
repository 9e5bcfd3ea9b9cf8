"""Reports over crawls, fetches, feeds and the ledger, with expected values on small built rows."""

from __future__ import annotations

import datetime as dt

from postlake.operators import cards, feeds, ledger, reports
from postlake.operators.wire import decode_postings
from postlake.plans import publish
from tests.test_cards import card, pages_df
from tests.test_runs import ENVELOPES

UTC = dt.timezone.utc
DAY = [dt.datetime(2026, 1, d, 12, tzinfo=UTC) for d in range(1, 10)]
EMPTY = "<ul></ul>"


def _crawls(spark, rows):
    return spark.createDataFrame(rows, "crawl_id long, keywords string, location string, started_at timestamp")


def _show(*ids):
    return "".join(card(f"urn:x:{i}") for i in ids)


def test_spells_end_only_at_complete_crawls_without_the_job(spark):
    # Crawls 1, 3, 4 and 5 reach their end; crawl 2 breaks off, so it proves nothing gone.
    shown = {1: ("7", "8"), 2: ("8",), 3: ("7",), 4: ("8",), 5: ("7", "8", "")}
    pages = [(c, 0, 200, _show(*ids)) for c, ids in shown.items()]
    pages += [(c, 1, 500 if c == 2 else 200, None if c == 2 else EMPTY) for c in shown]
    pages += [(99, 0, 200, _show("7")), (99, 1, 200, EMPTY)]
    crawls = _crawls(spark, [(c, "Data+Engineer", None, DAY[c]) for c in shown])
    got = {
        (r.jobId, r.spell): (r.n_crawls, r.opened_at.day, r.last_seen_at.day, r.closed_at and r.closed_at.day)
        for r in reports.listing_spells(crawls, pages_df(spark, pages)).collect()
    }
    day = {c: DAY[c].day for c in shown}
    assert got == {
        ("7", 1): (2, day[1], day[3], day[4]),
        ("7", 2): (1, day[5], day[5], None),
        ("8", 1): (2, day[1], day[2], day[3]),
        ("8", 2): (2, day[4], day[5], None),
    }


def test_spells_of_repeated_and_undated_crawls(spark):
    shown = {1: ("7",), 2: ("7", "7"), 3: ("8",), 4: ("7",)}
    pages = [(c, 0, 200, _show(*ids)) for c, ids in shown.items()] + [(c, 1, 200, EMPTY) for c in shown] + [(5, 0, 200, None)]
    rows = [(1, "k", None, None), (2, "k", None, DAY[2]), (2, "k", None, DAY[2]), (3, "k", None, DAY[3]), (4, "k", "x", DAY[4]), (5, None, None, DAY[5])]
    spells = reports.listing_spells(_crawls(spark, rows), pages_df(spark, pages))
    at = lambda t: t and t.day
    got = {(r.location, r.jobId, r.spell): (r.n_crawls, at(r.opened_at), at(r.last_seen_at), at(r.closed_at)) for r in spells.collect()}
    assert got == {(None, "7", 1): (3, 3, 3, 4), (None, "8", 1): (1, 4, 4, None), ("x", "7", 1): (1, 5, 5, None)}


def _spells_plan(spark):
    crawls, pages = _crawls(spark, [(1, "k", None, DAY[1])]), pages_df(spark, [(1, 0, 200, _show("7"))])
    return reports.listing_spells(crawls, pages)._jdf.queryExecution().optimizedPlan().toString()


def test_spells_take_one_step_a_crawl(spark):
    assert "RowFrame, 1, unboundedfollowing" not in _spells_plan(spark)


def test_spells_shuffle_only_the_ids_of_cards(spark):
    plan = _spells_plan(spark)
    assert "struct(jobId" in plan and "company, " not in plan


def test_crawl_stats_parse_each_page_once(spark, monkeypatch):
    parse, passes = cards.parsed_pages, []
    monkeypatch.setattr(cards, "parsed_pages", lambda *given: passes.append(1) or parse(*given))
    pages = [(1, 0, 200, _show("7", "8", "8", "")), (1, 0, 200, _show("7", "8", "8", "")), (1, 1, 200, EMPTY), (1, 2, 200, _show("5"))]
    pages += [(2, 0, 200, _show("8", "9")), (2, 1, None, _show("6")), (3, 1, 200, _show("6")), (4, 0, 200, None), (99, 0, 200, _show("4"))]
    crawls = _crawls(spark, [(c, "k", None, DAY[c]) for c in (1, 2, 2, 3, 4, 5)])
    seen = spark.createDataFrame([("7", 1), ("7", 2), (None, 1)], "jobId string, run_id long")
    got = sorted(map(tuple, reports.crawl_stats(crawls, pages_df(spark, pages), seen).collect()))
    assert got == [
        (1, 1, 4, 3, 2, "empty"),
        (2, 1, 2, 2, 1, "failed"),
        (2, 1, 2, 2, 1, "failed"),
        (3, 0, 0, 0, 0, "missing"),
        (4, 0, 0, 0, 0, "empty"),
        (5, 0, 0, 0, 0, "missing"),
    ]
    assert len(passes) == 1


def test_detail_coverage_counts_ok_fetches_only(spark):
    new = spark.createDataFrame(
        [("1", 1, "u1"), ("2", 1, None), ("", 1, ""), ("4", 1, "u4"), ("5", 42, "u1")], "jobId string, crawl_id long, applyUrl string"
    )
    api = spark.createDataFrame([("1", 200), ("1", 200), ("", 302), ("4", 404), ("5", None)], "jobId string, status int")
    pages = spark.createDataFrame([("u1", 200), ("", 200), ("u4", 200)], "url string, status int")
    got = reports.detail_fetch_coverage(new, _crawls(spark, [(1, "k", None, DAY[0])]), api, pages).collect()
    assert {r.day: tuple(r)[1:] for r in got} == {DAY[0].date(): (4, 0.5, 0.5, 0.25), None: (1, 0.0, 1.0, 0.0)}


def test_markup_drift_compares_with_the_day_before(spark):
    pages = pages_df(spark, [(1, 0, 200, _show("1", "2")), (1, 0, 200, _show("1", "2"))]).unionByName(
        pages_df(spark, [(2, 0, 200, card("urn:x:3", href=None, skills="SQL"))]).selectExpr(
            "crawl_id", "page_no", "status", "fetched_at + interval 3 days AS fetched_at", "html"
        )
    )
    details = spark.createDataFrame(
        [("u", 200, DAY[0], "<h2>Requirements</h2><ul><li>SQL</li></ul>")], "url string, status int, fetched_at timestamp, html string"
    )
    api = spark.createDataFrame([], "jobId string, status int, fetched_at timestamp, body string")
    got = {(r.source, r.field, r.day.day): (r.n_records, r.share, r.prev_share) for r in reports.markup_drift_daily(pages, details, api).collect()}
    assert len(got) == 14
    assert got["search_pages", "applyUrl", 1] == (2, 1.0, None) and got["search_pages", "applyUrl", 4] == (1, 0.0, 1.0)
    assert got["search_pages", "skills", 1] == (2, 0.0, None) and got["search_pages", "skills", 4] == (1, 1.0, 0.0)
    assert got["detail_pages", "requirements", 1] == (1, 1.0, None) and got["detail_pages", "description", 1] == (1, 0.0, None)


def test_feed_links_meet_cards_by_the_number_that_ends_their_path(spark):
    links = ["http://b/x-11?ref=5", "http://b/11/", "http://b/x-12#13", "http://b/all?job=11", "http://b/11//"]
    items = "".join(f"<item><title>t</title><link>{link}</link></item>" for link in links)
    polls = spark.createDataFrame([(p, DAY[p], f"<rss><channel>{items}</channel></rss>") for p in (1, 2)], "poll_id long, fetched_at timestamp, xml string")
    pages = pages_df(spark, [(1, 0, 200, _show("11", "11", "", "5")), (1, 0, 200, _show("11", "11", "", "5")), (2, 1, 200, _show("12"))])
    got = {r.link: (r.jobId, r.n_polls, r.n_cards, r.first_in_feed.day, r.first_on_card is None) for r in feeds.feed_card_overlap(polls, pages).collect()}
    first = DAY[1].day
    assert got == {
        links[0]: ("11", 2, 2, first, False),
        links[1]: ("11", 2, 2, first, False),
        links[2]: ("12", 2, 0, first, True),
        links[3]: (None, 2, 0, first, True),
        links[4]: (None, 2, 0, first, True),
    }


def test_ledger_growth_counts_an_id_once(spark):
    seen = spark.createDataFrame([("a", 1), ("a", 1), ("", 1), ("a", 3), ("b", 5), ("", 5)], "jobId string, run_id long")
    assert sorted(map(tuple, ledger.ledger_growth_by_run(seen).collect())) == [(1, 2, 2), (3, 0, 2), (5, 1, 3)]


def test_lost_postings_are_sent_once(spark, tmp_path):
    pages = pages_df(spark, [(1, 0, 200, _show("1", "2", ""))])
    api = spark.createDataFrame([("1", 200, '{"description": "<p>d</p>"}')], "jobId string, status int, body string")
    details = spark.createDataFrame([], "url string, status int, html string")
    seen = spark.createDataFrame([("1", 4), ("1", 2), ("2", 1), ("", 1), ("9", 3)], "jobId string, run_id long")
    topic = spark.createDataFrame(
        [(None, b'{"jobId": "2"}', "jobs", 0, 1, DAY[0], 0), (None, b'{"jobId": "1"', "jobs", 0, 2, DAY[0], 0), (None, b'{"jobId": "1"}', "other", 0, 3, DAY[0], 0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int",
    )
    lost = publish.republish_lost_postings(pages, api, details, seen, topic, str(tmp_path / "first")).collect()
    assert {r.jobId: (r.first_run, r.route, r.description) for r in lost} == {"1": (2, "api", "d"), "": (1, "none", None), "9": (3, None, None)}
    sent = publish.read_topic_files(spark, str(tmp_path / "first" / "topic")).drop("run_id")
    assert {r.jobId for r in decode_postings(sent).collect()} == {"1", ""}
    again = publish.republish_lost_postings(pages, api, details, seen, topic.unionByName(sent), str(tmp_path / "second"))
    assert [r.jobId for r in again.collect()] == ["9"]


def test_lost_postings_are_sent_after_a_large_run_number(spark, tmp_path):
    pages = pages_df(spark, [(1, 0, 200, _show("1"))])
    api = spark.createDataFrame([], "jobId string, status int, body string")
    details = spark.createDataFrame([], "url string, status int, html string")
    seen = spark.createDataFrame([("1", 1 << 40)], "jobId string, run_id long")
    topic = spark.createDataFrame([], ENVELOPES)
    lost = publish.republish_lost_postings(pages, api, details, seen, topic, str(tmp_path)).collect()
    assert [(r.jobId, r.first_run, r.route) for r in lost] == [("1", 1 << 40, "none")]
    assert publish.read_topic_files(spark, f"{tmp_path}/topic").count() == 1


def test_search_pages_are_parsed_once(spark, data_root):
    pages = spark.read.parquet(f"{data_root}/sf0.001/search_pages.parquet")
    plan = cards.first_sightings(pages)
    plan.collect()
    text = plan._jdf.queryExecution().executedPlan().toString()
    final = text.split("== Initial Plan ==")[0]
    assert final.count("ArrowEvalPython") + final.count("BatchEvalPython") == 1, final
