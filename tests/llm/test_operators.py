"""Corpus operators on small built rows, odd ones included, against plain versions of each job."""

from __future__ import annotations

import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from postlake.llm import contamination, host_reputation, language_model, packing, quality, repeated_text, similar_sets, token_totals, top_k, toxicity
from postlake.operators.components import components

SCHEMA = "doc_id long, text string, lang string, source string, score string, node string, n string"
LABELS = "doc_id long, good int, toxic int"


def made_up(seed: int, n: int) -> str:
    """Made-up prose for the tests."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abdeiklmnorstu", k=rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    base = made_up(1, 120)
    words = base.split()
    near = " ".join([*words[:60], "changed", *words[61:]])
    far = " ".join([*words[:60], *made_up(2, 60).split()])
    return [
        base, base, near, far, made_up(3, 40) + "\n" + " ".join(words[20:70]), None, "", " \t\n", "one", "two words",
        "Ünïcödé  text   with runs of spaces\n\n 's it <|endoftext|> end", "a" * 700, made_up(4, 5000), made_up(5, 3) + "  ",
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Null, empty, very long, equal and repeated rows, with columns named like the operators' own."""
    rows = [(i, text, None if i % 3 else "en", "s", "x", "y", "z") for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, "no id", None, None, None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_packing_keeps_every_token_once(docs, empty, texts):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rows = packing.pack(docs, folder, 256).collect()
    for i, text in enumerate(texts):
        if i == 3:
            continue  # occurs twice
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(b"".join(r.token_ids for r in pieces), "<u4").tolist() == want
        assert [r.start for r in pieces] == np.cumsum([0, *(r.length for r in pieces)])[:-1].tolist()
    for sequence in {r.sequence_id for r in rows}:
        parts = sorted((r.offset, r.length) for r in rows if r.sequence_id == sequence)
        assert [o for o, _ in parts] == np.cumsum([0, *(n for _, n in parts)])[:-1].tolist() and sum(n for _, n in parts) <= 256
    assert sum(r.length for r in rows if r.doc_id == 3) == 2 * next(r.doc_tokens for r in rows if r.doc_id == 3)
    assert packing.pack(empty, folder).count() == 0


def test_similar_groups_match_plain_comparison(docs, empty, texts):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        return {tuple(words[i : i + 4]) for i in range(max(len(words) - 3, 1))} if words else set()

    sets = [shingles(text.lower() if text and text.isascii() else text) for text in texts]
    want = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    want[i] = want[j] = min(want[i], want[j])
    got = similar_sets.similar_groups(docs).where("doc_id is not null").distinct().orderBy("doc_id").collect()
    assert [r.component_id for r in got] == want
    assert [r.n_shingles for r in got] == [len(s) for s in sets]
    assert similar_sets.similar_groups(empty).count() == 0


@pytest.mark.parametrize("percent", [80, 85])
def test_signatures_meet_at_the_threshold(percent):
    """Sets that differ as much as they may share a signature, wherever their differences lie."""
    rng, signer = np.random.default_rng(3), similar_sets.Signer(percent)
    for both in [*range(1, 130), 300, 2000, 20_000]:
        most = both * 100 // percent - both  # elements of the union that are not in both
        for mine in {0, most // 2, most}:
            shared = rng.integers(0, 2**64, both, dtype=np.uint64)
            # Evenly spread differences spoil the most parts.
            extra = np.array([((2 * i + 1) << 63) // max(most, 1) for i in range(most)], np.uint64)
            extra = rng.permutation(extra)
            a, b = np.unique(np.r_[shared, extra[:mine]]), np.unique(np.r_[shared, extra[mine:]])
            assert not most or set(signer.sign(a).tolist()) & set(signer.sign(b).tolist()), (both, mine)


def test_shared_signatures_take_few_bytes():
    """Packed by bucket, signatures lose no document that shares one, and take about seven bytes each."""
    rng = np.random.default_rng(5)
    texts = [(rng.choice(rng.integers(0, 2**64, 40_000, dtype=np.uint64), 400, replace=False), 1_000_000 + i) for i in range(300)]
    texts += [(texts[0][0], 7), (texts[1][0], 8), (texts[0][0], 9), (texts[2][0], 1_000_002)]  # one id comes twice
    signatures, nodes = np.concatenate([s for s, _ in texts]), np.repeat([i for _, i in texts], 400)
    rows = list(similar_sets.packed(signatures, nodes))
    size = sum(len(zlib.compress(part, 1)) for part in map(b"".join, zip(*[row[1:] for row in rows])))
    assert size < 8 * len(nodes)
    owners, want, got = {}, set(), set()
    for signature, node in zip(signatures.tolist(), nodes.tolist()):
        owners.setdefault(signature >> 20, set()).add(node)
    for signature, ids in owners.items():
        want |= {(signature, len(ids), min(ids), i) for i in ids if len(ids) > 2 or len(ids) == 2 and i != min(ids)}
    for bucket in {row[0] for row in rows}:
        parts = [row for row in rows if row[0] == bucket]
        columns = similar_sets.shared_in(bucket, [p[1] for p in parts], [p[2] for p in parts])
        got |= set(zip(*(c.tolist() for c in columns)))
    assert got == want and len(want) > 800


def test_documents_that_share_many_signatures_are_compared_once(spark):
    """Of signatures with the same documents one is left, and none whose documents are all in one component."""
    groups = {10: (1, 2, 5), 11: (1, 2, 5), 12: (1, 2, 6), 13: (1, 2, 3), 14: (1, 2, 5, 6), 15: (1, 2, 6)}
    component = {1: 1, 2: 1, 3: 1, 5: 5, 6: 5}
    rows = [(signature, node, component[node]) for signature, nodes in groups.items() for node in nodes]
    left = similar_sets._differing(spark.createDataFrame(rows, "signature long, node long, component long"))
    assert sorted(r.signature for r in left.collect()) == [10, 12, 14]


def test_blocks_are_compared_in_little_memory():
    shingles = np.unique(np.random.default_rng(5).integers(0, 2**64, 300, dtype=np.uint64))
    sets = {1: shingles, 2: shingles[2:], 3: shingles[150:], 4: shingles[1:]}
    components = {1: 1, 2: 2, 3: 3, 4: 1}
    block = [{"node": i, "component": components[i], "n_shingles": len(s), "parity": similar_sets.parities(s)} for i, s in sets.items()]
    kind = pa.list_(pa.struct({"node": pa.int64(), "component": pa.int64(), "n_shingles": pa.int64(), "parity": pa.binary()}))
    blocks = pa.array([block, block[:2]] * 2000, kind)
    read = pa.RecordBatch.from_arrays([blocks, blocks], ["left", "right"])
    tracemalloc.start()
    try:
        found = [{tuple(pair.values()) for pair in out.to_pylist()} for out in similar_sets._across(85)(iter([read]))]
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == [{(1, 2), (2, 4)}, {(1, 2)}] * 2000
    assert most < read.nbytes


def test_parities_are_short_and_never_differ_more_than_their_sets():
    rng = np.random.default_rng(6)
    for n in (1, 70, 1000, 5000):
        shingles = np.unique(rng.integers(0, 2**64, n + 20, dtype=np.uint64))
        a, b = similar_sets.parities(shingles[:n]), similar_sets.parities(shingles[20:])
        assert 8 * len(a) <= max(64, 2 * n)
        size = min(len(a), len(b))
        odd = np.bitwise_count(similar_sets.folded(a, size) ^ similar_sets.folded(b, size)).sum()
        assert 0 < odd <= 2 * min(n, 20)


def test_schemes_stand_every_difference():
    """Of the choices of equal parts, more groups than the spare ones keep at least one."""
    for most in range(1, 200):
        scheme = similar_sets.Scheme(most)
        width = scheme.parts // scheme.groups
        needed = width - len(scheme.choices[0]) + 1  # differences that spoil a whole group
        changed = np.zeros((scheme.groups, width), np.int64)
        changed[: most // needed, :needed] = 1
        equal = scheme.of_choices(changed.ravel()) == 0
        assert equal.any(axis=1).sum() > scheme.spare


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80), (80, 80)], "a long, b long")
    assert {tuple(r) for r in components(links).collect()} == {(i, 0) for i in range(1, 41)} | {(90, 80)}


def test_repeated_passages_match_plain_search(docs, empty, texts):
    window = 50
    data = [(i, (t or "").encode()) for i, t in enumerate(texts)] + [(3, texts[3].encode())]
    starts = Counter(d[s : s + window] for _, d in data for s in range(len(d) - window + 1))
    want = {}
    for i, d in data:
        gone = {p for s in range(len(d) - window + 1) if starts[d[s : s + window]] > 1 for p in range(s, s + window)}
        if gone:
            want[i] = bytes(b for p, b in enumerate(d) if p not in gone)
    runs, found = repeated_text.repeated_windows(docs, window, (16, 40))
    assert {r.doc_id for r in runs.collect()} == set(want)
    spans = runs.groupBy("doc_id").agg(F.collect_set(F.struct("first", "last")).alias("runs"))
    cut = found.join(spans, "doc_id").mapInArrow(repeated_text._cut(window), "doc_id long, kept binary, spans array<struct<start: int, end: int>>")
    assert {r.doc_id: bytes(r.kept) for r in cut.collect()} == want
    assert repeated_text.cut_repeats(empty).count() == 0


def test_leaks_need_four_fifths_of_an_item(spark, docs, empty, texts):
    words = texts[12].split()
    items = [(1, " ".join(words[4000:4030]).upper()), (2, " ".join([*words[10:24], *made_up(9, 16).split()])), (3, "too short"), (4, None), (None, "x")]
    found = contamination.leaks(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert [(r.doc_id, r.item_id, r.n_shared, r.containment) for r in found.collect()] == [(12, 1, 26, 1.0)]
    assert contamination.leaks(empty, spark.createDataFrame(items, "item_id long, text string")).count() == 0
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_leaks_of_short_items_and_scripts_without_spaces(spark):
    # Made-up texts and items.
    texts = [(0, "Well: the red fox, again."), (1, "the fox is red"), (2, "今日は天気がとても良いので散歩に行きましょう"), (3, "fox")]
    items = [(1, "The red fox!"), (2, "天気がとても良い"), (3, "Fox"), (4, "..."), (5, "red wolf")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = contamination.leaks(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.containment) for r in found.collect()} == {(0, 1, 1.0), (2, 2, 1.0), (0, 3, 1.0), (1, 3, 1.0), (3, 3, 1.0)}


def test_top_k_breaks_ties_by_id(spark):
    rng = random.Random(5)
    rows = [(i, [rng.choice([-0.5, 0.01, 0.3]) for _ in range(4)]) for i in range(60)]
    odd = [(60, None), (61, [None, 1.0, 1.0, 1.0]), (62, [math.nan] * 4), (63, [math.inf] * 4), (80, [1.0, 2.0])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = top_k.top_k(frame, F.col("vec_id") % 20 == 0, k=7, tile=16, lanes=3).orderBy("query_id", "rank").collect()
    whole = {i: [math.floor(64 * x) for x in np.float32(v).astype(float)] for i, v in rows}
    want = []
    for q in (0, 20, 40):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:7]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    assert [tuple(r) for r in got] == want
    assert top_k.top_k(frame.where("false"), F.lit(True)).count() == 0


def test_token_totals_apply_each_batch_once(spark, docs, tmp_path):
    counts = token_totals.count_tokens(docs, os.environ["TOKENIZER_DIR"])
    totals = token_totals.TokenTotals(spark, f"file://{tmp_path}/totals")
    assert totals.totals().count() == 0
    assert totals.commit("1", token_totals.inserted(counts)) and not totals.commit("1", token_totals.inserted(counts))
    everything = totals.totals().agg(F.sum("documents"), F.sum("tokens")).first()
    assert tuple(everything) == (docs.count(), counts.agg(F.sum("n_tokens")).first()[0])
    one = counts.where("doc_id = 12")
    totals.commit("2", token_totals.revised(one, one.withColumn("n_tokens", F.lit(5).cast("long"))))
    assert totals.totals().agg(F.sum("tokens")).first()[0] == everything[1] - one.first().n_tokens + 5
    totals.commit("3", token_totals.deleted(counts.where("doc_id != 12 or doc_id is null")))
    assert [(r.documents, r.tokens) for r in totals.totals().collect()] == [(1, 5)]


def test_url_rules_and_reputation(spark):
    urls = ["http://A.net/x", "http://b.example.net/en/1", "http://example.com/de/", "http://x.org/fr/", "http://bad.org/1?q", "ftp://ok.org#t", "none", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    outcomes = spark.createDataFrame([("bad.org", 0)] * 400 + [("ok.org", 1)] * 400 + [(None, 1), ("ok.org", None)], "host string, good int")
    rules = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]
    got = host_reputation.judge(pages, outcomes, rules).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in got] == [
        ("a.net", "/x", "net/", "block"), ("b.example.net", "/en/1", "example.net/en/", "allow"), ("example.com", "/de/", "example.com/de/", "block"),
        ("x.org", "/fr/", "org/fr/", "allow"), ("bad.org", "/1", None, "block"), ("ok.org", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
    ]
    assert host_reputation.judge(pages, outcomes.where("false"), rules).count() == len(urls)


def test_hosts_without_outcomes_have_the_reputation_above_them(spark):
    urls = ["http://new.bad.org/1", "http://new.good.org/1", "http://other.zip/1", "http://fresh.worse/1", "http://a.bad.org/1", "none"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = [("a.bad.org", 0)] * 2000 + [("b.good.org", 1)] * 6000 + [("x.worse", 0)] * 3000
    got = host_reputation.judge(pages, spark.createDataFrame(rows, "host string, good int"), []).orderBy("page_id").collect()
    assert [r.verdict for r in got] == ["block", "allow", "allow", "block", "block", "allow"]
    assert got[2].reputation_bound == pytest.approx(6 / 11, abs=0.01) and got[5].reputation_bound is None


def test_classifiers_on_held_out_rows(spark, empty):
    # Made-up prose; debris repeats marks, and "zorkish" stands for an insult.
    rows, labels = [], []
    for i in range(240):
        text, good, toxic = made_up(100 + i, 80), int(i % 4 != 0), int(i % 5 == 0)
        text = text if good else text.replace(" ", "*** ")
        rows.append((i, f"{text}. you are zorkish{'' if i % 2 else 'ly'} and more" if toxic else text))
        labels.append((i, good, toxic))
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    known = spark.createDataFrame([r for r in labels if r[0] % 3], LABELS)
    for score, at in ((quality.score_quality, 1), (toxicity.score_toxicity, 2)):
        got = {r.doc_id: r.score for r in score(docs, known).collect()}
        assert len(got) == 242 and all(0 <= s <= 1 for s in got.values())
        unseen = [r for r in labels if r[0] % 3 == 0]
        assert sum((got[r[0]] >= 0.5) == bool(r[at]) for r in unseen) >= 0.95 * len(unseen)
        assert score(empty, known).count() == 0 and score(docs, known.where("false")).count() == 242


def test_language_model_scores(spark, docs, empty):
    lines = ["a b a b a b c", "a b c a b", "b a b c", None, ""]
    train = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    asked = spark.createDataFrame([(0, "a"), (1, "A b"), (2, "a a"), (3, "a c"), (4, "a new"), (5, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in language_model.score_texts(asked, train).collect()}
    counts = Counter(w for line in lines for w in [*(line or "").split(), "\n"])
    total, kinds = sum(counts.values()), len(counts)
    base = lambda w: math.log10((counts[w] + 0.1) / (total + 0.1 * (kinds + 1)))
    assert got[4].base_score == pytest.approx(base("a") + base("new") + base("\n")) and (got[4].n_tokens, got[4].n_known) == (3, 2)
    assert got[1].score > got[2].score and got[5].n_tokens == 1
    assert language_model.score_texts(docs, docs).count() == docs.count()
    assert language_model.score_texts(docs, empty).agg(F.max("n_known")).first()[0] == 0
    assert language_model.score_texts(empty, docs).count() == 0


def test_language_model_counts_pairs_seen_once(spark):
    train = spark.createDataFrame([(0, "a b a c"), (1, "d")], "doc_id long, text string")
    asked = spark.createDataFrame([(0, "d"), (1, "c d")], "doc_id long, text string")
    got = {r.doc_id: r for r in language_model.score_texts(asked, train).collect()}
    # "d" opens one of two texts and ends it, each seen once: 0.25 of 2 and of 1, and the rest by shorter contexts.
    base = {"d": 1.1 / 7.6, "end": 2.1 / 7.6}
    want = math.log10(0.125 + 0.75 * base["d"]) + math.log10(0.25 + 0.75 * (0.25 + 0.75 * base["end"]))
    assert got[0].score == pytest.approx(want, abs=0.05)
    assert got[0].score > got[0].base_score + 0.2


def test_language_model_knows_contexts_of_two_words(spark):
    train = spark.createDataFrame([(0, "a x b"), (1, "c x d")] * 20, "doc_id long, text string")
    asked = spark.createDataFrame([(0, "a x b"), (1, "a x d"), (2, "c x d"), (3, "c x b"), (4, "x b"), (5, "new x b")], "doc_id long, text string")
    # After "x" alone, "b" and "d" are alike; the word before it decides.
    got = {r.doc_id: r.score for r in language_model.score_texts(asked, train).collect()}
    assert got[0] > got[1] + 1 and got[2] > got[3] + 1
    for i, text in enumerate(["a x b", "a x d", "c x d", "c x b", "x b", "new x b"]):
        alone = language_model.score_texts(asked.where(F.col("doc_id") == i), train).first().score
        assert alone == pytest.approx(got[i]), text  # whatever text comes before


def test_pointers_round_trip():
    values = np.sort(np.random.default_rng(2).integers(0, 100_000, 5000))
    assert (language_model.EliasFano(*language_model.EliasFano.encode(values))[np.arange(5000)] == values).all()
