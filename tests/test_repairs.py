"""Repairs and reports over several sources, compared with plain Python over the landed tables."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from postlake.operators import catalogue, ledger
from postlake.plans import jobs, publish
from postlake.schemas import POSTING_FIELDS
from postlake.sources import tables as T

UTC = dt.timezone.utc


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def messages(spark, folder):
    """Decoded messages of the topic with their time, in topic order."""
    times = T.envelopes(spark, folder).select("topic", "partition", "offset", "timestamp")
    rows = jobs.decode_postings(spark, folder).join(times, ["topic", "partition", "offset"]).collect()
    return sorted(rows, key=lambda r: (r.timestamp, r.partition, r.offset))


def test_ledger_is_repaired_once(spark, folder, messages, tmp_path):
    path = str(tmp_path / "ledger")
    seen = {r.jobId for r in T.seen_ids(spark, folder).collect()}
    want = defaultdict(list)
    for r in messages:
        if r.jobId is not None and r.jobId not in seen:
            want[r.jobId].append(r.timestamp)
    got = jobs.repair_seen_ledger(spark, folder, path).collect()
    assert {r.jobId: (r.first_sent, r.n_messages) for r in got} == {i: (min(t), len(t)) for i, t in want.items()} and got
    assert {r.jobId for r in ledger.read_ledger(spark, path).collect()} == set(want)
    assert jobs.repair_seen_ledger(spark, folder, path).count() == 0


def test_changed_requirements_are_sent_again(spark, folder):
    old = {r.jobId: r for r in jobs.enrich_postings(spark, folder).collect()}
    new = {r.jobId: r.requirements for r in jobs.cascade_requirements(spark, folder).collect()}
    want = {i: (r.route, r.requirements, new[i]) for i, r in old.items() if r.route != "none" and r.requirements != new[i]}
    assert {r.jobId: tuple(r)[1:] for r in jobs.backfill_requirements(spark, folder).collect()} == want and want


def is_usable(response):
    try:
        return (response.status is not None and not 400 <= response.status <= 599) and isinstance(json.loads(response.body or ""), dict)
    except ValueError:
        return False


def test_late_details_are_sent_once(spark, folder, tmp_path):
    work = str(tmp_path / "work")
    shown = {(r.crawl_id, r.page_no): r.fetched_at for r in T.search_pages(spark, folder).collect()}
    api = {r.jobId: r for r in T.api_responses(spark, folder).collect()}
    pages = {r.url: r for r in T.detail_pages(spark, folder).collect()}
    details = {r.jobId: r for r in jobs.enrich_postings(spark, folder).collect()}
    want = {}
    for card in jobs.drop_seen_cards(spark, folder).collect():
        until = shown[card.crawl_id, card.page_no] + dt.timedelta(hours=1)
        used = []
        if card.jobId in api and is_usable(api[card.jobId]):
            used.append(("api", api[card.jobId].fetched_at))
        page = pages.get(card.applyUrl) if card.applyUrl else None
        if page is not None and page.status is not None and not 400 <= page.status <= 599:
            used.append(("page", page.fetched_at))
        if used and all(at > until for _, at in used):
            detail = details[card.jobId]
            want[card.jobId] = (*used[0], detail.description, detail.requirements, detail.applyLink)
    got = {r.jobId: tuple(r)[1:] for r in jobs.publish_late_details(spark, folder, work).collect()}
    assert got == want and want
    assert publish.read_topic_files(spark, f"{work}/topic").count() == len(want)
    assert jobs.publish_late_details(spark, folder, work).count() == 0


def test_catalogue_lists_every_job_once(spark, folder, messages, tmp_path):
    found = defaultdict(dict)
    for r in messages:
        found[r.jobId].setdefault("topic", [None, []])[1].append(r.timestamp)
        found[r.jobId]["topic"][0] = (r.title, r.company, r.location, r.applyUrl)
    shown = {(r.crawl_id, r.page_no): r.fetched_at for r in T.search_pages(spark, folder).collect()}
    kept = {(r.crawl_id, r.page_no) for r in jobs.crawl_prefix(spark, folder).collect()}
    for r in sorted(jobs.extract_cards(spark, folder).collect(), key=lambda r: (r.crawl_id, r.page_no, r.card_pos)):
        if (r.crawl_id, r.page_no) in kept:
            found[r.jobId].setdefault("card", [(r.title, r.company, r.location, r.applyUrl), []])[1].append(shown[r.crawl_id, r.page_no])
    from postlake.operators import feeds

    items = feeds.extract_feed_items(T.board_feeds(spark, folder)).withColumn("jobId", feeds.link_job_id(F.col("link"))).where("link is not null")
    for r in sorted(items.collect(), key=lambda r: (r._fetched_ts, r.poll_id, r.item_pos)):
        found[r.jobId].setdefault("feed", [None, []])[1].append(r._fetched_ts)
        found[r.jobId]["feed"][0] = (r.title, r.company, None, r.link)
    want = {}
    for job, sources in found.items():
        if job:
            names = [s for s in ("topic", "card", "feed") if s in sources]
            described = [next((sources[s][0][i] for s in names if sources[s][0][i]), None) for i in range(4)]
            times = [t for s in names for t in sources[s][1]]
            want[job] = (*described, names, min(times), max(times))
    table = str(tmp_path / "catalogue")
    for _ in range(2):
        rows = jobs.posting_catalogue(spark, folder, table).collect()
        assert len(rows) == len(want) and {r.jobId: tuple(r)[1:] for r in rows} == want


def test_census_counts_fields_by_type(spark):
    values = ['{"jobId": "1", "requirements": ["a"], "x": 1}', '{"jobId": 2.5, "requirements": {}, "x": null, "x": true}', '{"JobId": null, "title": null}', "[1]", '{"a": 1}, {"b": 2}', '{"a": 1', None]
    at = [dt.datetime(2026, 1, 1 + i, tzinfo=UTC) for i in range(len(values))]
    rows = [(v.encode() if v else None, "jobs", 0, i, at[i]) for i, v in enumerate(values)] + [(b'{"y": 1}', "other", 0, 99, at[0])]
    got = catalogue.topic_field_census(spark.createDataFrame(rows, "value binary, topic string, partition int, offset long, timestamp timestamp"))
    assert {(r.field, r.type): (r.n_messages, r.in_bronze) for r in got.collect()} == {
        ("jobId", "string"): (1, "kept"), ("jobId", "number"): (1, "converted"), ("requirements", "array"): (1, "kept"), ("requirements", "object"): (1, "dropped"),
        ("x", "number"): (1, "dropped"), ("x", "boolean"): (1, "dropped"), ("JobId", "null"): (1, "dropped"), ("title", "null"): (1, "kept"),
    }


def test_census_of_the_tables(spark, folder):
    want = Counter()
    kinds = {str: "string", bool: "boolean", int: "number", float: "number", list: "array", dict: "object", type(None): "null"}
    for r in T.envelopes(spark, folder).where("topic = 'jobs' and value is not null").collect():
        try:
            value = json.loads(bytes(r.value).decode(errors="replace"))
        except ValueError:
            continue
        if isinstance(value, dict):
            want.update((key, kinds[type(v)]) for key, v in value.items())
    rows = jobs.topic_field_census(spark, folder).collect()
    assert {(r.field, r.type): r.n_messages for r in rows} == want
    assert all((r.in_bronze == "dropped") == (r.field not in POSTING_FIELDS) for r in rows if r.field != "requirements")


def test_skill_demand_follows_first_messages(spark, folder, messages):
    weeks = {}
    for r in messages:
        if r.jobId is not None:
            day = r.timestamp.astimezone(UTC).date()
            weeks.setdefault(r.jobId, day - dt.timedelta(days=day.weekday()))
    totals, named = Counter(weeks.values()), Counter()
    for r in jobs.tag_posting_skills(spark, folder).collect():
        named[weeks[r.jobId], r.skill] += 1
    want, order = {}, sorted(totals)
    for skill in {skill for _, skill in named}:
        shares = [named[week, skill] / totals[week] for week in order]
        for i, week in enumerate(order):
            before = shares[max(i - 4, 0) : i]
            want[week, skill] = (named[week, skill], shares[i], pytest.approx(sum(before) / len(before)) if before else None)
    got = {(r.week, r.skill): (r.n_postings, r.share, r.prev_share) for r in jobs.skill_demand_weekly(spark, folder).collect()}
    assert got == want and len(order) > 1
