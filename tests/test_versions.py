"""Version history of postings, compared with a plain pass over each job's messages in order."""

from __future__ import annotations

import datetime as dt
import json
import random
from itertools import groupby

from postlake.operators import topic


def test_versions_match_a_plain_pass(spark):
    rng = random.Random(5)
    start = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for offset in range(400):
        job = rng.choice(["hot", "hot", "hot", "", "b"])
        body = {"jobId": job, "title": rng.choice(["x", "x", None]), "requirements": rng.choice([["a", "b"], ["a", "b"], ["b", "a"]])}
        # Some messages share a time; some hours hold none of a job's messages.
        when = start + dt.timedelta(minutes=20 * rng.randrange(60))
        rows.append((None, json.dumps(body).encode(), "jobs", offset % 3, offset, when, 0))
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"

    want = set()
    decoded = sorted((json.loads(r[1])["jobId"], r[5], r[3], r[4], r[1]) for r in rows)
    for job, messages in groupby(decoded, key=lambda m: m[0]):
        runs = [list(run) for _, run in groupby(messages, key=lambda m: m[4])]
        for i, run in enumerate(runs):
            until = runs[i + 1][0][1] if i + 1 < len(runs) else None
            want.add((job, i + 1, json.loads(run[0][4])["title"], run[0][1].timestamp(), until and until.timestamp(), len(run)))
    got = topic.posting_versions(spark.createDataFrame(rows, schema)).selectExpr(
        "jobId", "version", "title", "double(valid_from)", "double(valid_to)", "n_messages"
    )
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, want))
