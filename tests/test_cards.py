"""Search-page cards and the pagination cut, on small built pages."""

from __future__ import annotations

import datetime as dt

from postlake.operators import cards

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def card(urn, title="Engineer", company="Acme", href="https://jobs/x?a=1&amp;b=2", skills=None, inner=""):
    urn_attr = "" if urn is None else f' data-entity-urn="{urn}"'
    skill = "" if skills is None else f'<span class="s">Skills: {skills}</span>'
    link = "" if href is None else f'<a class="base-card__full-link" href="{href}">x</a>'
    return (
        f'<li><div class="base-card job-search-card"{urn_attr}>{link}'
        f'<h3 class="base-search-card__title"> {title} </h3>'
        f'<h4 class="base-search-card__subtitle">{company}</h4>'
        f'<span class="job-search-card__location">Oslo,&nbsp;Norway</span>{skill}{inner}</div></li>'
    )


def pages_df(spark, rows):
    return spark.createDataFrame(
        [(c, p, s, T0, h) for c, p, s, h in rows],
        "crawl_id long, page_no int, status int, fetched_at timestamp, html string",
    )


def test_cards_fields_and_odd_ids(spark):
    html = (
        card("urn:li:jobPosting:101", title="Data <b>Engineer</b>", skills="SQL, Spark")
        + card("urn:li:jobPosting:", company="ACME  Inc")
        + card("202", href=None)
        + card(None, inner=card("urn:x:303"))
        + '<li><div class="decoy-card" data-entity-urn="urn:x:999"></div></li>'
    )
    got = cards.extract_cards(pages_df(spark, [(1, 0, 200, html)])).orderBy("card_pos").collect()
    assert [r.jobId for r in got] == ["101", "", "202", "", "303"]
    assert [r.card_pos for r in got] == [0, 1, 2, 3, 4]
    # Text nodes are stripped and joined without a separator.
    assert got[0].title == "DataEngineer"
    assert got[0].skills == "SQL, Spark"
    assert got[1].skills is None
    assert got[0].applyUrl == "https://jobs/x?a=1&b=2"
    assert got[2].applyUrl is None
    assert got[0].location == "Oslo, Norway" or got[0].location == "Oslo,Norway"


def test_pagination_cut(spark):
    one = card("urn:a:1")
    two = card("urn:a:2") + card("urn:a:2")
    rows = [
        # crawl 1: pages 0, 1 kept, page 2 empty ends it, page 3 ignored
        (1, 0, 200, one), (1, 0, 200, one), (1, 1, 200, two), (1, 2, 200, "<ul></ul>"), (1, 3, 200, one),
        # crawl 2: page 1 missing
        (2, 0, 200, two), (2, 2, 200, one),
        # crawl 3: page 0 failed
        (3, 0, 503, None), (3, 1, 200, one),
        # crawl 4: transport failure on page 1
        (4, 0, 200, one), (4, 1, None, None),
    ]
    got = sorted(tuple(r) for r in cards.crawl_prefix(pages_df(spark, rows)).collect())
    assert got == [(1, 0, 1, 0), (1, 1, 2, 1), (2, 0, 2, 0), (4, 0, 1, 0)]


def test_first_sighting_and_seen_ids(spark):
    rows = [
        (1, 0, 200, card("urn:a:1", title="first") + card("urn:a:2")),
        (2, 0, 200, card("urn:a:1", title="later") + card("urn:a:3") + card("urn:a:")),
    ]
    pages = pages_df(spark, rows)
    first = {r.jobId: r for r in cards.first_sightings(pages).collect()}
    assert set(first) == {"1", "2", "3", ""}
    assert first["1"].title == "first" and first["1"].crawl_id == 1
    seen = spark.createDataFrame([("2", 1), ("", 1), (" 3", 1)], "jobId string, run_id long")
    assert sorted(r.jobId for r in cards.drop_seen_cards(pages, seen).collect()) == ["1", "3"]
