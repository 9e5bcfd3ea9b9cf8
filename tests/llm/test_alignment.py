"""Token alignment against a plain comparison of all tokens of every text."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from tokenizers import Tokenizer

from postlake.llm import alignment

# The characters of a byte-level vocabulary stand for bytes: printable ones for themselves, others from 256 on.
PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTES = {chr(b): b for b in PRINTABLE} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - PRINTABLE))}


@pytest.fixture(scope="module")
def texts():
    return [
        None, "", " ", "a", "The quick brown fox, it's quick!", "  two  spaces \n\n and lines\t end ", "Ünïcödé ﬁ 漢字 emoji 🙂 text",
        "a literal ▁ mark", "<|endoftext|> as text <s> </s> <0x41>", "x" * 900, "The quick brown fox " * 400, "\n leading", "The quick brown fox",
    ]


@pytest.fixture(scope="module")
def plain(texts):
    """Per text its tokens with their byte ranges, and per pair of ids its links."""
    from sentencepiece import SentencePieceProcessor

    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    rows = []
    for text in texts:
        if not text:
            rows.append(([], []))
            continue
        a_tokens = [(i, bytes(BYTES[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
        b_tokens = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)]
        whole = (" " + text).encode()
        good = all(b"".join(data for _, data in tokens) == whole for tokens in (a_tokens, b_tokens))
        ranges = []
        for tokens in (a_tokens, b_tokens) if good else ([], []):
            end, placed = 0, []
            for i, data in tokens:
                placed.append((i, end, end := end + len(data)))
            ranges.append(placed)
        rows.append(tuple(ranges))
    return rows


def linked(a, b):
    """Links of two tokenised texts, found by walking along both."""
    for i, start, end in a:
        for j, from_, to in b:
            if from_ >= end:
                break
            if to > start:
                yield i, j


def grouped(a, b):
    shared = sorted({end for *_, end in a} & {end for *_, end in b})
    first, out = 0, []
    for end in shared:
        out.append("|".join(",".join(str(i) for i, start, _ in side if first <= start < end) for side in (a, b)))
        first = end
    return out


def test_alignment_equals_a_plain_comparison(spark, texts, plain):
    rows = [(i, text, "x", 7) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, groups string, run int").repartition(3)
    aligned = alignment.align(docs, os.environ["TOKENIZER_DIR"])
    counts = Counter(link for row in plain for link in linked(*row))
    most = {}
    for (_, j), n in counts.items():
        most[j] = max(most.get(j, 0), n)
    got = alignment.groups(aligned).join(alignment.link_scores(aligned), ["run", "place"], "left").collect()
    assert len(got) == len(texts)
    for row in got:
        a, b = plain[row.doc_id]
        links, groups = list(linked(a, b)), grouped(a, b)
        assert (row.n_a, row.n_b, row.n_groups, row.n_links, row.groups) == (len(a), len(b), len(groups), len(links), ";".join(groups))
        assert (row.n_best or 0) == sum(counts[link] == most[link[1]] for link in links)
        assert (row.count_sum or 0) == sum(counts[link] for link in links)
    pairs = {(r.a_id, r.b_id): (r.n_links, r.is_best) for r in alignment.pair_counts(aligned).collect()}
    assert pairs == {link: (n, n == most[link[1]]) for link, n in counts.items()}


def test_many_runs_merge_like_one(plain):
    counts = [Counter(alignment.pair_of(*link) for link in linked(*row)) for row in plain]
    runs = [alignment._sums(*(alignment.np.array(side) for side in zip(*c.items()))) for c in counts if c]
    pairs, sums, best = alignment.merged(runs)
    want = sum(counts, Counter())
    assert pairs.tolist() == sorted(want) and dict(zip(pairs.tolist(), sums.tolist())) == want
    assert all(any(b for p, b in zip(pairs.tolist(), best.tolist()) if p >> 24 == second) for second in {p >> 24 for p in want})


def test_very_long_white_space():
    spiller = alignment.Spiller(alignment.Aligner(os.environ["TOKENIZER_DIR"]), 0)
    spiller.add(1, " " * 1_500_000 + "x")
    rows, runs = spiller.spill()
    assert rows.column("n_links")[0].as_py() >= rows.column("n_a")[0].as_py() > 0 and runs.num_rows > 0


def test_rows_without_texts(spark):
    docs = spark.createDataFrame([(None, "some text"), (3, None), (3, "some text"), (3, "some text")], "doc_id long, text string")
    for some in (docs, docs.limit(0), docs.where("text is null")):
        aligned = alignment.align(some, os.environ["TOKENIZER_DIR"])
        assert alignment.groups(aligned).count() == some.count()
        assert alignment.link_scores(aligned).count() == some.where("text is not null").count()
