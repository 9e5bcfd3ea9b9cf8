"""Periodic runs against a search of every period of every text, word by word."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from postlake.llm import periodic_runs


def plain_runs(words):
    """All runs by their definition: longest stretches of each period, unless a smaller period fits."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period) and (start, end) not in found:
                found[start, end] = period
            start = max(start + 1, end - period + 1)
    return sorted((start, end - start, period) for (start, end), period in found.items())


def made_up(rng, letters, pieces):
    """Made-up words with repeated stretches of many periods, some within others."""
    words = []
    for _ in range(pieces):
        root = rng.choices(letters, k=rng.choice((1, 2, 3, 5, 7, 8, 11, 16, 17, 31, 40)))
        if rng.random() < 0.3:
            root = root[: rng.randint(1, len(root))] * rng.randint(1, 6)
        words += (root * rng.randint(1, 7))[: rng.randint(1, 300)]
    return words


def test_runs_equal_a_plain_search():
    rng = random.Random(5)
    texts = [made_up(rng, letters, rng.randint(0, 9)) for letters in ("ab", "abcdefgh", "abcdefghijklmnopqrstuvwxyz") for _ in range(60)]
    ends = np.cumsum([len(words) + 1 for words in texts])
    codes = np.concatenate([[*map(ord, words), -1 - i] for i, words in enumerate(texts)])
    found = periodic_runs.find_runs(codes, ends)
    for words, end in zip(texts, ends.tolist()):
        first = end - len(words) - 1
        got = sorted((start - first, length, period) for start, length, period in found if first <= start < end)
        assert got == plain_runs(words)
    assert len(found) > 300 and max(period for *_, period in found) >= 40


@pytest.fixture(scope="module")
def texts():
    phrase = "one two three four five six seven eight nine"
    return [
        None, "", " \t\n", "word", "x x x x x", "x\tx x\nx x x", f"so {' '.join([phrase] * 5)} one two end",
        "a b " * 30, "a b " * 3, "ü é " * 8, "z " * 40_000 + "end", "no repetition here",
    ]


def test_texts_are_collapsed_to_one_period(spark, texts):
    rows = [(i, text, "x", 1) for i, text in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[6], (None, "y " * 9, "x", 1)], "doc_id long, text string, runs string, n_words int")
    found = periodic_runs.periodic_runs(docs.repartition(3)).collect()
    assert len(found) == len(texts) + 2 and sum(r.doc_id == 6 for r in found) == 2
    for row in found:
        words = ((texts[row.doc_id] if row.doc_id is not None else "y " * 9) or "").encode().split()
        runs = plain_runs(words) if len(words) < 1000 else [(0, 40_000, 1)]
        assert [tuple(run) for run in row.runs] == runs and row.n_words == len(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed.encode() == b" ".join(word for i, word in enumerate(words) if i not in gone)
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0


def test_summary_names_the_run_that_repeats_most(spark):
    text = "a b c d a b c d a b c d a b c d e x x x x x x x f y y y y y y y"
    rows = {r.doc_id: r for r in periodic_runs.summary(periodic_runs.periodic_runs(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string"))).collect()}
    assert rows[1][1:6] == (3, 17, 7, 1, 7000) and rows[2][1:6] == (0, None, None, None, None)
    assert rows[1].runs_sha256 == hashlib.sha256(b"0,16,4\n17,7,1\n25,7,1\n").hexdigest()
    assert rows[1].collapsed_sha256 == hashlib.sha256(b"a b c d e x f y").hexdigest()
    assert rows[2].runs_sha256 == rows[2].collapsed_sha256 == hashlib.sha256(b"").hexdigest()
