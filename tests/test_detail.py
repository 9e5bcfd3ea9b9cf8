"""Detail rules on small built pages and responses: requirements, routes, descriptions and apply links."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from postlake.functions.text import text_requirements
from postlake.operators import detail

CARDS = "jobId string, title string, company string, location string, skills string, applyUrl string"
API = "jobId string, status int, body string"
PAGES = "url string, status int, html string"


def _cards(spark, rows):
    return spark.createDataFrame([(job, None, None, None, None, url) for job, url in rows], CARDS)


def _list(item):
    return f"<ul><li>{item}</li></ul>"


# Page fragment, then its requirements by the live, the extended and the cascading rule.
FRAGMENTS = [
    (f"<h2>Our REQUIREMENTS</h2><p>x</p>{_list('a')}", ["a"], ["a"], ["a"]),
    (f"<h2>Requirements</h2><h2>Perks</h2>{_list('a')}", ["a"], ["a"], ["a"]),
    (f"{_list('z')}<h3>What you bring</h3>{_list('a')}", [], ["a"], ["a"]),
    (f"{_list('z')}<h3>What <b>you</b> bring</h3>{_list('a')}", [], ["a"], ["z"]),
    (f"{_list('z')}<div><h2>Requirements</h2></div><h3>Qualifications</h3>{_list('a')}", [], ["z"], ["a"]),
    (f"<h2>Requirements</h2><ul><li>a {_list('b')}</li></ul>", ["ab", "b"], ["ab", "b"], ["ab", "b"]),
    (f"<h4>Requirements</h4>{_list('a')}", [], ["a"], ["a"]),
]


def test_page_requirements_by_each_rule(spark):
    pages = [(f"u{i}", 200, f'<div class="description__text">{f[0]}</div>') for i, f in enumerate(FRAGMENTS)]
    pages = spark.createDataFrame(pages, PAGES)
    new = _cards(spark, [(str(i), f"u{i}") for i in range(len(FRAGMENTS))])
    none = spark.createDataFrame([], API)
    live = {r.url[1:]: r.requirements for r in detail.parse_detail_pages(pages).collect()}
    extended = {r.jobId: r.requirements for r in detail.page_detail_extended(new, pages).collect()}
    cascade = {r.jobId: r.requirements for r in detail.cascade_requirements(new, none, pages).collect()}
    got = [(live[k], extended[k], cascade[k]) for k in map(str, range(len(FRAGMENTS)))]
    assert got == [f[1:] for f in FRAGMENTS]


TEXTS = {
    "Requirements:\n- SQL\n* Python\n\u2022 Spark\nPerks\n- Bike": ["SQL", "Python", "Spark"],
    "QUALIFICATIONS - one - two": ["one - two"],
    "Requirements\nSQL\nPython": [],
    "Requirements are few\nQualifications\n- A": ["A"],
    "Requirements\n- C--\n---\n- A*": ["C", "", "A"],
    "Requirements\u00a0:\n- A": ["A"],
    "Requirements\n-\nSQL\n- B": [""],
    "": [],
}


def test_requirements_in_text(spark):
    rows = spark.createDataFrame([(t,) for t in TEXTS], "t string").select("t", text_requirements(F.col("t")).alias("r"))
    assert {r.t: r.r for r in rows.collect()} == TEXTS


BUTTON = '<a class="apply-button"></a>'
# API status and body, detail page status and text, then route, description, requirements and apply link.
ROUTES = [
    (200, "{}", 200, BUTTON, "api", "", [], None),
    (
        200,
        {"description": "<p>Requirements:</p><p>- SQL</p>", "applyMethod": {"applyUrl": "a"}, "applyUrl": "b"},
        200, BUTTON, "api", "Requirements:\n- SQL", ["SQL"], "a",
    ),
    (200, {"description": f"<h2>Requirements</h2>{_list('SQL')}"}, 404, None, "api", "Requirements\nSQL", [], None),
    (200, {"applyMethod": {"applyUrl": ""}, "applyUrl": "b"}, 404, None, "api", "", [], "b"),
    (200, {"description": None, "applyMethod": None}, 404, None, "api", "", [], None),
    (200, "[]", 200, '<div class="description__text">A <b>B</b></div><a class="apply__button" href="c"></a>', "page", "A\nB", [], "c"),
    (429, None, 200, BUTTON, "page", "", [], "u6"),
    (200, "<p>x</p>", 200, '<a class="apply-button" href=""></a>', "page", "", [], ""),
    (200, '{"a": 1} {"b": 2}', 200, BUTTON, "page", "", [], "u8"),
    (429, None, 404, None, "none", None, None, None),
    (None, None, None, None, "none", None, None, None),
]


@pytest.fixture(scope="module")
def fetched(spark):
    api = [(str(i), r[0], r[1] if r[1] is None or isinstance(r[1], str) else json.dumps(r[1])) for i, r in enumerate(ROUTES)]
    pages = [(f"u{i}", r[2], r[3]) for i, r in enumerate(ROUTES)]
    new = [(str(i), f"u{i}") for i in range(len(ROUTES))] + [("no link", None), ("empty link", "")]
    return _cards(spark, new), spark.createDataFrame(api, API), spark.createDataFrame(pages, PAGES)


def test_routes_and_their_detail(fetched):
    got = {r.jobId: (r.route, r.description, r.requirements, r.applyLink) for r in detail.enrich_postings(*fetched).collect()}
    want = {str(i): r[4:] for i, r in enumerate(ROUTES)}
    assert got == want | {"no link": ("none", None, None, None), "empty link": ("none", None, None, None)}
    assert {r.jobId: r.route for r in detail.route_detail(*fetched).collect()} == {k: v[0] for k, v in got.items()}


def test_pages_that_failed_give_defaults(fetched):
    new, _, pages = fetched
    got = {r.jobId: (r.description, r.requirements, r.applyLink) for r in detail.page_detail_extended(new, pages).collect()}
    assert got["9"] == ("", [], "u9") and got["no link"] == ("", [], None)
    links = {r.applyUrl: r.applyLink for r in detail.resolve_apply_links(new, pages).collect()}
    assert links["u5"] == "c" and links["u6"] == "u6" and links["u9"] == "u9" and None not in links
