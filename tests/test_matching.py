"""Matching vacancies and ranking searches, against plain versions on small built rows."""

from __future__ import annotations

import datetime as dt
import random

from postlake.operators import crawl_plan, matching
from tests.test_cards import card, pages_df

START = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
SIDE = "company string, title string, seen_at timestamp"


def _sightings(rng, n, prefix):
    """Made-up postings of few names, so that many agree and times tie."""
    names = ["Acme", "ACME ", "Bolt", "", None]
    titles = ["Data Engineer", "data  engineer (m/f)", "Analyst", "[x]", None]
    hours = lambda: dt.timedelta(hours=rng.choice((0, 6, 24)) * rng.randrange(60))
    return [(f"{prefix}{i}", rng.choice(names), rng.choice(titles), START + hours()) for i in range(n)]


def test_matches_are_the_nearest_in_time(spark):
    rng = random.Random(5)
    wanted, offered = _sightings(rng, 150, "link"), _sightings(rng, 60, "job")
    company = {"Acme": "acme", "ACME ": "acme", "Bolt": "bolt"}
    title = {"Data Engineer": "data engineer", "data  engineer (m/f)": "data engineer", "Analyst": "analyst"}
    want = {}
    for link, firm, name, at in wanted:
        near = [
            (abs(at - seen), job) for job, f, t, seen in offered
            if company.get(f) and company.get(f) == company.get(firm) and title.get(t) and title.get(t) == title.get(name)
            and abs(at - seen) <= dt.timedelta(days=3)
        ]
        apart, job = min(near, default=(None, None))
        want[link] = (job, apart and apart // dt.timedelta(microseconds=1) if apart is not None else None)
    want = {link: (job, 0 if job and not apart else apart) for link, (job, apart) in want.items()}
    got = matching.match_vacancies(
        spark.createDataFrame(wanted, f"link string, {SIDE}"), spark.createDataFrame(offered, f"jobId string, {SIDE}"), days=3
    ).collect()
    assert len(got) == len(wanted) and {r.link: (r.jobId, r.apart_us) for r in got} == want
    assert any(job for job, _ in want.values()) and not all(job for job, _ in want.values())


def _greedy(found):
    """Searches in greedy order: (search, jobs found, jobs added)."""
    left, ranked, seen = dict(found), [], set()
    while left:
        name = min(left, key=lambda s: (-len(left[s] - seen), s[0], s[1] or ""))
        added = left.pop(name) - seen
        if not added:
            break
        seen |= added
        ranked.append((*name, len(found[name]), len(added)))
    return ranked


def test_searches_are_ranked_as_one_after_the_other(spark):
    rng = random.Random(8)
    found = {
        (f"k{rng.randrange(12)}", rng.choice((None, "a", "b"))): {str(int(rng.paretovariate(0.4)) % 300) for _ in range(rng.randrange(1, 40))}
        for _ in range(30)
    }
    rows = [(search, job) for search, jobs in found.items() for job in [*jobs, min(jobs)]]
    frame = spark.createDataFrame(rows, "search struct<keywords: string, location: string>, jobId string")
    got = crawl_plan.rank_by_gain(frame).orderBy("rank").collect()
    assert [tuple(r)[1:5] for r in got] == _greedy(found)
    assert [r.rank for r in got] == list(range(1, len(got) + 1)) and got[-1].covered == 1.0
    assert crawl_plan.rank_by_gain(frame.limit(0)).count() == 0


def test_searches_count_kept_pages_of_known_crawls(spark):
    shown = {1: ("1", "2", ""), 2: ("2", "3"), 3: ("1",), 9: ("7", "8", "9")}
    pages = [(c, 0, 200, "".join(card(f"urn:x:{i}") for i in ids)) for c, ids in shown.items()]
    pages += [(1, 2, 200, card("urn:x:5"))]  # behind a missing page
    crawls = spark.createDataFrame(
        [(1, "Data+Engineer", None, START), (2, "data engineer ", None, START), (3, "data", "Oslo", START)],
        "crawl_id long, keywords string, location string, started_at timestamp",
    )
    got = crawl_plan.choose_searches(crawls, pages_df(spark, pages)).collect()
    assert [tuple(r) for r in got] == [(1, "data engineer", None, 3, 3, 1.0)]
