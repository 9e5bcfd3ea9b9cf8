"""Every stage of the corpus pipeline on small built tables, odd rows included."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, component_id long"


def made_up(seed, n):
    """Made-up prose for the tests."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abdeiklmnorstu", k=rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    items = [(1, "Yes"), (2, made_up(90, 20)), (3, None), (4, "")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(1, 1, 0), (2, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="module")
def docs(spark):
    passage = "é" + made_up(7, 60) + "é"
    near = made_up(1, 200).split()
    texts = {
        1: " ".join(near), 2: " ".join([*near[:90], "other", *near[91:]]), 3: f"{made_up(2, 40)} ê{passage[1:]} {made_up(3, 30)}",
        4: f"{made_up(4, 40)} {passage} {made_up(5, 30)}", 5: f"yes {made_up(6, 50)} yes", 6: f"{made_up(8, 80)} {made_up(90, 20)} {made_up(9, 80)}",
        7: None, 8: "", 9: made_up(10, 4000),
    }
    rows = [(i, text, "en", "s", len(text or ""), "x", 5) for i, text in texts.items()]
    return spark.createDataFrame([*rows, rows[4], (None, made_up(11, 30), None, None, None, None, None)], SCHEMA).repartition(3)


def kept(stage, spark, docs, folder):
    out = stage(spark, docs, folder)
    assert out.columns == docs.columns
    return {r.doc_id: r for r in out.collect()}, out.count()


def test_stages_keep_clean_documents(spark, docs, folder):
    every = {1, 2, 3, 4, 5, 6, 7, 8, 9, None}
    rows, n = kept(corpus_pipeline.drop_toxic, spark, docs, folder)
    assert set(rows) == every and n == 11
    rows, n = kept(corpus_pipeline.drop_near_copies, spark, docs, folder)
    assert set(rows) == every - {2} and n == 9
    rows, n = kept(corpus_pipeline.drop_benchmark_leaks, spark, docs, folder)
    assert set(rows) == every - {6} and n == 10


def test_cut_passages_leave_whole_characters(spark, docs, folder):
    before = {r.doc_id: r.text for r in docs.collect()}
    rows, n = kept(corpus_pipeline.cut_repeated_passages, spark, docs.dropDuplicates(["doc_id"]), folder)
    assert n == 10
    passage = made_up(7, 60)
    for i in (3, 4):
        text = rows[i].text
        assert passage not in text and "�" not in text and len(text) == rows[i].n_chars
        # What is left of a text is a beginning and an end of it.
        assert any(before[i].startswith(text[:cut]) and before[i].endswith(text[cut:]) for cut in range(len(text) + 1))
    assert all(rows[i].text == before[i] for i in (5, 6, 7, 8, 9, None))


def test_pipeline_runs_through_and_without_documents(spark, docs, folder, tmp_path):
    for some in (docs, docs.limit(0)):
        tables = str(tmp_path / str(some is docs))
        some.write.parquet(f"{tables}/documents.parquet")
        for name in ("benchmark", "labels"):
            spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{tables}/{name}.parquet")
        pieces = corpus_pipeline.run(spark, tables)
        assert {r.doc_id for r in pieces.collect()} == ({1, 3, 4, 5, 7, 8, 9, None} if some is docs else set())
