"""Every job runs over the landed tables (small scale and the odd copy), and stream and batch forms agree."""

from __future__ import annotations

import inspect
import os

import pytest

from postlake.plans import jobs

JOB_NAMES = sorted(
    n for n, f in inspect.getmembers(jobs, inspect.isfunction) if not n.startswith("_") and f.__module__ == jobs.__name__
)

# Key columns of some results: no two rows may share them.
KEYS = {
    "extract_cards": ["crawl_id", "page_no", "card_pos"],
    "crawl_prefix": ["crawl_id", "page_no"],
    "first_sightings": ["jobId"],
    "drop_seen_cards": ["jobId"],
    "enrich_postings": ["jobId"],
    "crawl_stats": ["crawl_id"],
    "decode_postings": ["topic", "partition", "offset"],
    "quarantine_bad_messages": ["topic", "partition", "offset"],
    "latest_posting_per_job": ["jobId"],
    "merge_seen_ledger": ["jobId"],
    "stream_first_seen": ["jobId"],
    "repost_clusters": ["jobId"],
    "near_duplicate_postings": ["jobId_a", "jobId_b"],
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("name", JOB_NAMES)
def test_job_runs_with_unique_keys(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    rows = df.collect()
    assert [f.name for f in df.schema.fields]
    key = KEYS.get(name)
    if key:
        keys = [tuple(r[k] for k in key) for r in rows]
        assert len(keys) == len(set(keys))


def _set(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_stream_first_seen_equals_batch(spark, folder):
    cols = ["jobId", "crawl_id", "page_no", "card_pos", "title", "company", "location", "skills", "applyUrl"]
    assert _set(jobs.stream_first_seen(spark, folder), cols) == _set(jobs.first_sightings(spark, folder), cols)


def test_stream_publish_equals_batch_publish(spark, folder):
    assert _set(jobs.stream_publish_new_postings(spark, folder), ["jobId"]) == _set(
        jobs.publish_new_postings(spark, folder), ["jobId"]
    )


def test_stream_bronze_equals_batch_bronze(spark, folder):
    cols = ["jobId", "title", "company", "description"]
    assert _set(jobs.stream_bronze_ingest(spark, folder), cols) == _set(jobs.ingest_bronze(spark, folder), cols)


def test_stream_quarantine_equals_batch(spark, folder):
    cols = ["partition", "offset", "reason"]
    assert _set(jobs.stream_quarantine_bad_messages(spark, folder), cols) == _set(
        jobs.quarantine_bad_messages(spark, folder), cols
    )
