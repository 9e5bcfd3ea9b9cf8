"""Tables that jobs keep: compacted bronze, the current postings and the ledger, over several runs."""

from __future__ import annotations

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from postlake.operators import bronze, ledger, topic

ENVELOPES = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
START = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _messages(spark, n, seed=3):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        body = {"jobId": rng.choice(["1", "2", "", None, "3"]), "title": f"t{i}", "company": rng.choice(["A/B", "007", "", None])}
        # Several messages share a time, so their position decides which is the latest.
        when = START + dt.timedelta(hours=rng.randrange(5))
        rows.append((None, json.dumps(body).encode(), rng.choice(["jobs", "jobs", "other"]), i % 3, i, when, 0))
    return spark.createDataFrame(rows, ENVELOPES)


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_compaction_keeps_rows_and_leaves_fewer_files(spark, tmp_path):
    source, table = str(tmp_path / "bronze"), str(tmp_path / "table")
    for seed in (1, 1, 2):
        bronze.write_bronze(bronze.to_bronze_rows(_messages(spark, 60, seed), F.lit(START)), source)

    def files(rows):
        return {r.company: r.n for r in rows.groupBy("company").agg(F.countDistinct("_file").alias("n")).collect()}

    before, want = files(bronze.read_bronze_files(spark, source)), _rows(bronze.read_bronze(spark, source))
    assert set(before) == {"A/B", "007", None} and min(before.values()) == 3
    assert _rows(bronze.compact_bronze(spark, source, table)) == want
    live = bronze.files.live_folders(spark, table)
    assert set(files(bronze.read_bronze_files(spark, live[0])).values()) == {1}
    # A small file size asks for more files than there are; each company still ends with fewer.
    assert _rows(bronze.compact_bronze(spark, source, table, file_bytes=1)) == want
    assert bronze.files.live_folders(spark, table) != live
    after = files(bronze.read_bronze_files(spark, bronze.files.live_folders(spark, table)[0]))
    assert all(after[c] < before[c] for c in before)


def test_compaction_sizes_files_by_their_text_before_compression(spark, tmp_path):
    source, table = str(tmp_path / "bronze"), str(tmp_path / "table")
    # Made-up postings of one company: 4 files, each of 100 KB of text that takes few bytes on disk.
    body = json.dumps({"jobId": "1", "company": "A", "description": "word " * 2000}).encode()
    messages = spark.createDataFrame([(None, body, "jobs", 0, i, START, 0) for i in range(10)], ENVELOPES).coalesce(1)
    for _ in range(4):
        bronze.write_bronze(bronze.to_bronze_rows(messages, F.lit(START)), source)
    # Spark would put parts as small as these together again.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert bronze.compact_bronze(spark, source, table, file_bytes=210_000).count() == 40
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    live = bronze.read_bronze_files(spark, bronze.files.live_folders(spark, table)[0])
    assert live.select("_file").distinct().count() == 2


def test_current_postings_do_not_depend_on_batches_or_repeats(spark, tmp_path):
    messages = _messages(spark, 120)
    want = _rows(topic.latest_posting_per_job(messages))
    assert _rows(topic.merge_latest_postings(messages, str(tmp_path / "once"))) == want
    table = str(tmp_path / "parts")
    for part in ("offset % 4 = 3", "offset < 50", "offset % 4 = 3", "true", "false"):
        merged = topic.merge_latest_postings(messages.where(part), table)
    assert _rows(merged) == want


def test_history_does_not_depend_on_batches_or_repeats(spark, tmp_path):
    messages = _messages(spark, 120)
    want = _rows(topic.posting_versions(messages))
    assert len(want) > 20 and _rows(topic.merge_posting_versions(messages, str(tmp_path / "once"))) == want
    table = str(tmp_path / "parts")
    for part in ("offset % 4 = 3", "offset < 50", "offset % 4 = 3", "true", "false"):
        merged = topic.merge_posting_versions(messages.where(part), table)
        assert len({(r.jobId, r.version) for r in merged.collect()}) == merged.count()
    assert _rows(merged) == want


def test_a_replayed_run_adds_its_new_ids_once(spark, tmp_path):
    path = str(tmp_path / "ledger")
    seen = spark.createDataFrame([("a", 1), ("a", 2), ("", 2)], "jobId string, run_id long")
    for _ in range(2):
        merged = ledger.merge_run(seen, spark.createDataFrame([("a",), ("b",), ("b",)], "jobId string"), path, 3)
        assert sorted(map(tuple, merged.collect())) == [("", 2), ("a", 1), ("b", 3)]
        assert [tuple(r) for r in ledger.read_ledger(spark, path).collect()] == [("b", 3)]
