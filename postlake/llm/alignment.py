"""Align the tokens of two vocabularies over a corpus, and count which tokens cover each other.

Each text is encoded by both.  Where tokens of both end at the same byte, a group ends.  Two
tokens are linked where their bytes overlap; how often a pair of ids is linked in the whole
corpus tells how well one stands for the other.

Pairs are counted externally.  The records (pair, document, links) of many texts are sorted by
the second vocabulary's id, then the first's, split into radix partitions and written as
compressed runs.  Runs of a partition are merged with a heap.  All pairs of a second id come out
together, so its highest count is known at once, and counts are then brought back to
the records of each run, which sums them by document.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from postlake.llm.encoding import SPLIT
from postlake.session import new_work_dir, ship_package

#: Partitions of the pairs, by the second id.
RADICES = 16
#: Pieces of text, repeated ones included, that a run is made from.
PIECES = 1 << 19
#: Pairs that a merging task holds before it merges them.
PAIRS = 1 << 22
# No token of either vocabulary reaches over a single space that a word follows.
_CUT = re.compile(r"(?<! ) (?=\S)")
ROWS = (
    "run long, place int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
    "radix long, pairs binary, records binary"
)
_DOC = ["run", "place", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups"]


def _packed(*columns: np.ndarray) -> bytes:
    """Arrays of whole numbers from 0, each in as few bytes a number as it needs, compressed."""
    narrow = [c.astype(np.min_scalar_type(int(c.max(initial=0)))) for c in columns]
    head = np.array([len(narrow), *(n for c in narrow for n in (len(c), c.itemsize))], "<i8")
    return zstandard.compress(b"".join(c.tobytes() for c in (head, *narrow)), 1)


def _unpacked(data: bytes) -> list[np.ndarray]:
    data = zstandard.decompress(data)
    at = 8 * (1 + 2 * int.from_bytes(data[:8], "little"))
    columns = []
    for length, size in np.frombuffer(data[8:at], "<i8").reshape(-1, 2).tolist():
        columns.append(np.frombuffer(data, f"<u{size}", length, at).astype(np.int64))
        at += length * size
    return columns


@dataclass
class Aligned:
    """The aligned tokens of many pieces of text: numbers per piece, and the linked pairs of all pieces end to end."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    groups: list[str]
    links: np.ndarray


class Aligner:
    """Encodes pieces of text by a byte-level and a sentence-piece vocabulary, and aligns the tokens."""

    def __init__(self, folder: str):
        self._folder = folder
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._a = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._a_sizes = np.array([len(token) for token in sorted(ranks, key=ranks.get)])
        self._b = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
        self._b_bytes = [self._bytes_of_piece(i) for i in range(self._b.get_piece_size())]
        self._b_sizes = np.array([len(token) for token in self._b_bytes])
        # Every id as text with what may follow it: another id of its side, the other side, or the next group.
        self._written = [f"{i}{mark}" for mark in ",|;" for i in range(max(len(ranks), len(self._b_bytes)))]

    def _bytes_of_piece(self, i: int) -> bytes:
        piece = self._b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self._b.is_byte(i) else piece.replace("▁", " ").encode()

    def _gives_back(self, piece: str) -> bool:
        return b"".join(map(self._b_bytes.__getitem__, self._b.encode(piece[1:]))) == piece.encode()

    def _first_ids(self, text: str) -> np.ndarray:
        try:
            return self._a.encode_to_numpy(text, disallowed_special=()).astype(np.int64)
        except ValueError:
            # Its pattern matcher gives up on very long white space; the slower library does not.
            tokenizer = Tokenizer.from_file(os.path.join(self._folder, "byte_bpe_50k.json"))
            tokenizer.encode_special_tokens = True
            return np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.int64)

    def align(self, pieces: list[str]) -> tuple[Aligned, np.ndarray]:
        """Align pieces, each starting with a space, and tell which of them both vocabularies give back byte for byte.

        The others have no tokens.
        """
        # The second vocabulary puts a space before every text.
        b_lists = self._b.encode([piece[1:] for piece in pieces], num_threads=1)
        b = np.fromiter(chain.from_iterable(b_lists), np.int64)
        good = np.ones(len(pieces), bool)
        if b"".join(map(self._b_bytes.__getitem__, b.tolist())) != "".join(pieces).encode():
            good = np.array([self._gives_back(piece) for piece in pieces])
            b = np.fromiter(chain.from_iterable(tokens for tokens, is_good in zip(b_lists, good) if is_good), np.int64)
        text = "".join(piece for piece, is_good in zip(pieces, good) if is_good)
        a = self._first_ids(text)
        a_ends, b_ends = np.cumsum(self._a_sizes[a]), np.cumsum(self._b_sizes[b])
        ends = np.cumsum([len(piece.encode()) if is_good else 0 for piece, is_good in zip(pieces, good)])

        def per_piece(places: np.ndarray) -> np.ndarray:
            return np.diff(np.searchsorted(places, ends, side="right"), prepend=0)

        # Between two neighbouring ends of any token lies exactly one pair of overlapping tokens.
        cuts = np.union1d(a_ends, b_ends)
        links = pair_of(a[np.searchsorted(a_ends, cuts)], b[np.searchsorted(b_ends, cuts)])
        shared = np.intersect1d(a_ends, b_ends, assume_unique=True)
        # Each group's tokens of the first side come before those of the second.
        a_group, b_group = np.searchsorted(shared, a_ends), np.searchsorted(shared, b_ends)
        a_last, b_last = shared[a_group] == a_ends, shared[b_group] == b_ends
        order = np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")
        n = len(self._written) // 3
        marked = np.concatenate([a + n * a_last, b + 2 * n * b_last])[order].tolist()
        n_a, n_b = per_piece(a_ends), per_piece(b_ends)
        upto = np.cumsum(n_a + n_b).tolist()
        groups = ["".join(map(self._written.__getitem__, marked[lo:hi])) for lo, hi in zip([0, *upto], upto)]
        return Aligned(n_a, n_b, per_piece(shared), per_piece(cuts), groups, links), good


def pair_of(a, b):
    """A number for a pair of ids, or an array of them, that sorts by radix partition, then second id, then first."""
    return (b % RADICES) << 48 | b << 24 | a


def ids_of(pair):
    """The first and second id of :func:`pair_of`."""
    return pair % (1 << 24), (pair // (1 << 24)) % (1 << 24)


def _gathered(values: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The stretches of ``values`` of the given starts and sizes, end to end."""
    return values[np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]


def _sums(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each different key, in order, with the sum of its values."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(values[order], first) if len(first) else first


class Spiller:
    """Aligns texts, and turns what it has gathered into a row per text and a run per radix partition.

    Texts are cut before words.  Words recur, so each different piece of a run is aligned once.
    """

    def __init__(self, aligner: Aligner, run: int):
        self._aligner, self.run = aligner, run
        self.pieces = 0
        self._texts: list[tuple[int | None, list[int]]] = []
        self._known: dict[str, int] = {}

    def add(self, doc_id: int | None, text: str | None) -> None:
        numbers: list[int] = []
        if text:
            known = self._known
            first, *rest = _CUT.split(" " + text)
            if first:
                numbers.append(known.setdefault(first, len(known)))
            numbers += [known.setdefault(" " + piece, len(known)) for piece in rest]
        self._texts.append((doc_id, numbers))
        self.pieces += len(numbers)

    def spill(self) -> Iterator[pa.RecordBatch]:
        """All texts added since the last spill, and the runs of their pairs."""
        ids, texts = zip(*self._texts)
        aligned, good = self._aligner.align(list(self._known))
        if not good.all():
            texts = [text if good[text].all() else [] for text in texts]
        sizes = np.array([len(text) for text in texts])
        piece = np.fromiter(chain.from_iterable(texts), np.int64, sizes.sum())
        n, upto = len(texts), np.r_[0, np.cumsum(sizes)]
        counts = {}
        for name in ("n_a", "n_b", "n_groups", "n_links"):
            sums = np.r_[0, np.cumsum(getattr(aligned, name)[piece])]
            counts[name] = pa.array(sums[upto[1:]] - sums[upto[:-1]])
        groups = ["".join(map(aligned.groups.__getitem__, text))[:-1] for text in texts]
        columns = {
            "run": pa.array(np.full(n, self.run)), "place": pa.array(np.arange(n, dtype=np.int32)),
            "doc_id": pa.array(ids, pa.int64()), **counts, "groups": pa.array(groups, pa.string()),
            "radix": pa.nulls(n, pa.int64()), "pairs": pa.nulls(n, pa.binary()), "records": pa.nulls(n, pa.binary()),
        }
        rows = pa.RecordBatch.from_pydict(columns)
        yield rows
        if len(piece):
            runs = self._runs(piece, np.repeat(np.arange(n), sizes), aligned.links, aligned.n_links)
            yield pa.RecordBatch.from_pylist(list(runs), rows.schema)
        self.run, self.pieces = self.run + 1, 0
        self._texts.clear()
        self._known.clear()

    def _runs(self, piece: np.ndarray, place: np.ndarray, links: np.ndarray, sizes: np.ndarray) -> Iterator[dict]:
        """Sort the records of all texts by pair and text, and pack them by radix partition."""
        both, times = np.unique(piece << 32 | place, return_counts=True)
        piece, place = both >> 32, both & 0xFFFFFFFF
        names, number = np.unique(links, return_inverse=True)
        of_piece = sizes[piece]
        numbers = _gathered(number, (np.cumsum(sizes) - sizes)[piece], of_piece)
        keys, n = _sums(numbers << 32 | np.repeat(place, of_piece), np.repeat(times, of_piece))
        pair, place = names[keys >> 32], keys & 0xFFFFFFFF
        edges = np.searchsorted(pair, np.arange(RADICES + 1) << 48)
        for radix, (lo, hi) in enumerate(zip(edges[:-1], edges[1:])):
            if hi > lo:
                first = np.flatnonzero(np.diff(pair[lo:hi], prepend=-1))
                texts = np.diff(np.r_[first, hi - lo])
                pairs = _packed(pair[lo:hi][first], np.add.reduceat(n[lo:hi], first))
                yield {"run": self.run, "radix": radix, "pairs": pairs, "records": _packed(texts, place[lo:hi], n[lo:hi])}


def align(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Encode and align every text, and write the texts and the runs of their pairs to the shared folder.

    Pass the result to :func:`groups`, :func:`pair_counts` and :func:`link_scores`.  A text
    that is null or empty, or that either vocabulary can't give back byte for byte, has
    no tokens.  Each row of ``docs`` is a text of its own, repeated ones and those without an id
    included; other columns are ignored.  ``tokenizer_dir`` holds the public vocabularies
    ``byte_bpe_50k`` (both forms) and ``piece_bpe_32k.model``.
    """
    spark = docs.sparkSession
    ship_package(spark)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spiller = Spiller(Aligner(tokenizer_dir), TaskContext.get().partitionId() << 32)
        waiting = False
        for read in batches:
            for doc_id, text in zip(read.column(0).to_pylist(), read.column(1)):
                spiller.add(doc_id, text.as_py())
                waiting = True
                if spiller.pieces >= PIECES:
                    yield from spiller.spill()
                    waiting = False
        if waiting:
            yield from spiller.spill()

    path = f"{new_work_dir(spark, 'token-alignment')}/rows"
    docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(rows, ROWS).write.option("compression", "zstd").parquet(path)
    return spark.read.schema(ROWS).parquet(path)


def groups(aligned: DataFrame) -> DataFrame:
    """Per text: numbers of tokens, groups and links, and the groups as ``a1,a2|b1;a3|b2,b3``, ids of both in order."""
    return aligned.where("radix is null").select(*_DOC)


def merged(runs: Iterable[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge sorted runs of (pair, count): pairs in order, their counts, and whether none of their second id is higher."""
    parts = []
    for pairs, counts in runs:
        second, first = np.unique(pairs >> 24, return_index=True)
        parts.append((pairs, counts, second.tolist(), [*first.tolist(), len(pairs)]))
    heap = [(second[0], run, 0) for run, (*_, second, _) in enumerate(parts) if second]
    heapq.heapify(heap)
    out: list[tuple[np.ndarray, ...]] = []
    while heap:
        current, here = heap[0][0], []
        while heap and heap[0][0] == current:
            _, run, at = heap[0]
            pairs, counts, second, edges = parts[run]
            here.append((pairs[edges[at] : edges[at + 1]], counts[edges[at] : edges[at + 1]]))
            if at + 1 < len(second):
                heapq.heapreplace(heap, (second[at + 1], run, at + 1))
            else:
                heapq.heappop(heap)
        pairs, counts = here[0] if len(here) == 1 else _sums(*(np.concatenate(part) for part in zip(*here)))
        out.append((pairs, counts, counts == counts.max()))
    return tuple(np.concatenate(part) for part in zip(*out))


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge all runs of each radix partition that a task gets into one, a bounded number of pairs at a time."""
    held: dict[int, list[tuple[np.ndarray, ...]]] = {}
    size, limit = 0, PAIRS
    for read in batches:
        for radix, data in zip(read.column(0).to_pylist(), read.column(1).to_pylist()):
            run = _unpacked(data)[:2]
            held.setdefault(radix, []).append(run)
            size += len(run[0])
            if size > limit:
                held = {radix: [merged(runs)[:2]] for radix, runs in held.items()}
                size = sum(len(runs[0][0]) for runs in held.values())
                limit = PAIRS + 2 * size
    for radix, runs in held.items():
        yield pa.RecordBatch.from_pylist([{"radix": radix, "pairs": _packed(*merged(runs))}])


def _runs(aligned: DataFrame, lanes: int) -> DataFrame:
    return aligned.where("radix is not null").withColumn("lane", F.pmod(F.xxhash64("run"), F.lit(lanes)).cast("int"))


def _counts(aligned: DataFrame, lanes: int) -> DataFrame:
    """One run per radix partition with all its pairs, merged in lanes first, so that no task reads all runs of a partition."""
    merged_ = _runs(aligned, lanes).select("radix", "pairs", "lane").repartition("radix", "lane").drop("lane")
    return merged_.mapInArrow(_merge, "radix long, pairs binary").repartition("radix").mapInArrow(_merge, "radix long, pairs binary")


def pair_counts(aligned: DataFrame, lanes: int = 16) -> DataFrame:
    """How often each pair of ids is linked: a_id, b_id, n_links, and is_best where no other a_id is linked more often with b_id."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for read in batches:
            for data in read.column(0).to_pylist():
                pairs, counts, best = _unpacked(data)
                columns = [pa.array(c) for c in (*ids_of(pairs), counts, best.astype(bool))]
                yield pa.RecordBatch.from_arrays(columns, ["a_id", "b_id", "n_links", "is_best"])

    return _counts(aligned, lanes).select("pairs").mapInArrow(rows, "a_id long, b_id long, n_links long, is_best boolean")


def _score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bring the counts of all pairs back to the records of each run, and sum them by text."""
    for read in batches:
        for row in read.to_pylist():
            every, counts, best = _unpacked(row["counts"])
            texts, place, n = _unpacked(row["records"])
            at = np.repeat(np.searchsorted(every, _unpacked(row["pairs"])[0]), texts)
            places, of_text = np.unique(place, return_inverse=True)
            sums = np.zeros((2, len(places)), np.int64)
            np.add.at(sums[0], of_text, n * best[at])
            np.add.at(sums[1], of_text, n * counts[at])
            columns = [np.full(len(places), row["run"]), places.astype(np.int32), *sums]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["run", "place", "n_best", "count_sum"])


def link_scores(aligned: DataFrame, lanes: int = 16) -> DataFrame:
    """Per text with tokens (run, place): links that are the best of their second id, and the sum of all links' counts."""
    counts = _counts(aligned, lanes).withColumnRenamed("pairs", "counts")
    counts = counts.withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))))
    met = _runs(aligned, lanes).select("run", "radix", "lane", "pairs", "records").join(counts, ["radix", "lane"])
    scores = met.select("run", "pairs", "records", "counts").mapInArrow(_score, "run long, place int, n_best long, count_sum long")
    return scores.groupBy("run", "place").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
