"""Job alerts over several micro-batches, with a stop and a restart in between."""

from __future__ import annotations

import datetime as dt
import json

from postlake.streaming import alerts
from postlake.streaming.topic import topic_stream

NOW = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
SCHEMA = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"


def test_each_match_is_reported_once(spark, tmp_path):
    topic, out, state = (str(tmp_path / name) for name in ("topic", "alerts", "state"))
    searches = spark.createDataFrame(
        [("data engineer", "oslo"), ("data engineer", "oslo"), ("data engineer", None), ("sql", "norway"), ("++", None)],
        "keywords string, location string",
    )

    def land(*postings):
        rows = [(None, json.dumps(p).encode(), "jobs", 0, i, NOW, 0) for i, p in enumerate(postings)]
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(topic)

    def run():
        alerts.start_alerts(topic_stream(spark, topic, max_per_trigger=1), searches, out, state)
        return sorted((r.keywords, r.location or "", r.jobId) for r in alerts.read_alerts(spark, out).collect())

    first = {"jobId": "1", "title": "Senior ENGINEER", "skills": "Data, SQL", "location": "Greater  OSLO, Norway"}
    land(first, {"jobId": "2", "title": "Data engineering", "location": None}, {"title": "data engineer"})
    land(first, {**first, "title": "Data Engineer II"})
    want = [("++", "", "1"), ("++", "", "2"), ("data engineer", "", "1"), ("data engineer", "oslo", "1"), ("sql", "norway", "1")]
    assert run() == want
    land(first, {"jobId": "3", "title": "Data engineer", "skills": "sql"})
    want += [("++", "", "3"), ("data engineer", "", "3")]
    assert run() == sorted(want)
    assert run() == sorted(want)
