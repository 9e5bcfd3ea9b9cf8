"""The published-id ledger: JSON-array state file round trip, import edge cases, merge and audit."""

from __future__ import annotations

import json
import os

from postlake.operators import ledger

ODD_IDS = ["", "123", "123 ", " 123", "ÄBC", "äbc", 'quote"in', "back\\slash", "comma,inside", "[bracket]", "line\nbreak"]


def test_export_then_import_gives_the_same_ids(spark, tmp_path):
    rows = [(j, 1) for j in ODD_IDS] + [(j, 2) for j in ODD_IDS[:4]] + [("123", 1)]
    seen = spark.createDataFrame(rows, "jobId string, run_id long")
    path = str(tmp_path / "seen_jobs.json")
    ledger.export_seen_ledger(spark, seen, path)
    with open(path, encoding="utf-8") as fh:
        written = json.load(fh)
    assert sorted(written) == sorted(ODD_IDS)
    assert sorted(r.jobId for r in ledger.import_seen_ledger(spark, path).collect()) == sorted(ODD_IDS)
    # Exporting again replaces the file as a whole.
    ledger.export_seen_ledger(spark, seen.where("run_id = 2"), path)
    with open(path, encoding="utf-8") as fh:
        assert sorted(json.load(fh)) == sorted(ODD_IDS[:4])


def test_export_of_an_empty_ledger_is_an_empty_array(spark, tmp_path):
    path = str(tmp_path / "empty.json")
    ledger.export_seen_ledger(spark, spark.createDataFrame([], "jobId string, run_id long"), path)
    with open(path, encoding="utf-8") as fh:
        assert json.load(fh) == []
    assert ledger.import_seen_ledger(spark, path).count() == 0


def test_import_reads_any_json_array_layout(spark, tmp_path):
    path = tmp_path / "state.json"
    path.write_text(json.dumps(["a", "b", "a", "", "é"], ensure_ascii=True) + "\n", encoding="utf-8")
    assert sorted(r.jobId for r in ledger.import_seen_ledger(spark, str(path)).collect()) == ["", "a", "b", "é"]
    path.write_text(json.dumps(["x", "y"], indent=4), encoding="utf-8")
    assert sorted(r.jobId for r in ledger.import_seen_ledger(spark, str(path)).collect()) == ["x", "y"]


def test_missing_state_file_is_the_empty_set(spark, tmp_path):
    assert ledger.import_seen_ledger(spark, os.path.join(str(tmp_path), "nothing.json")).count() == 0


def test_merge_keeps_first_run_and_is_idempotent(spark):
    seen = spark.createDataFrame([("a", 1), ("a", 2), ("b", 2), ("b", 2), ("", 1)], "jobId string, run_id long")
    new = spark.createDataFrame([("b",), ("c",), ("c",)], "jobId string")
    once = {r.jobId: r.first_run for r in ledger.merge_seen_ledger(seen, new, 3).collect()}
    assert once == {"a": 1, "b": 2, "": 1, "c": 3}
    again = ledger.merge_seen_ledger(
        seen.unionByName(new.selectExpr("jobId", "3L AS run_id")), new, 3
    ).collect()
    assert {r.jobId: r.first_run for r in again} == once


def test_audit_counts_per_run(spark):
    seen = spark.createDataFrame(
        [("a", 1), ("a", 1), ("b", 1), ("a", 2), ("c", 2), ("", 2)], "jobId string, run_id long"
    )
    got = {r.run_id: r.asDict() for r in ledger.seen_ledger_audit(seen).collect()}
    assert (got[1]["n_rows"], got[1]["n_ids"], got[1]["n_first"], got[1]["n_repeat_elsewhere"]) == (3, 2, 2, 0)
    assert (got[2]["n_rows"], got[2]["n_ids"], got[2]["n_first"], got[2]["n_repeat_elsewhere"]) == (3, 3, 2, 1)
    assert got[2]["has_empty_id"] and not got[1]["has_empty_id"]
