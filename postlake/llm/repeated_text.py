"""Find and cut passages that occur more than once in a corpus, by a depth-limited radix sort.

A suffix array would order all suffixes to the end.  To find repeated windows of a fixed
length, suffixes need ordering only that deep, and only while another one still shares
their beginning.  Each pass here groups suffixes by a longer digit: suffixes that are alone
in their group are done, groups whose windows are equal throughout are repeated, and only
the others go on to the next pass.

In the first passes one suffix stands for a run of neighbouring windows: the place, within
all of them, of the smallest hash of a digit.  Equal windows have it at the same place, so
they meet in one group.  In the last pass the digit is the whole window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from postlake.llm.common import saved
from postlake.llm.rolling import LONGEST, Rolling
from postlake.session import ship_package

SUFFIXES = "doc_id long, first int, last int, digit long, run long"


def suffixes(data: np.ndarray, window: int, digit: int, allowed: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of allowed windows (first and last start), the hash of their common digit and of the whole run."""
    hashes = Rolling(data)
    width, n = window - digit + 1, len(data) - window + 1
    # Low bits hold the place, so that the smallest value also tells where it is, and the leftmost wins.
    places = np.uint64(LONGEST - 1)
    values = (hashes.every(digit) & ~places) | np.arange(n + width - 1, dtype=np.uint64)
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    place = (np.minimum(back[:n], ahead[width - 1 : width - 1 + n]) & places).astype(np.int64)
    starts = np.flatnonzero(allowed[:n])
    if not len(starts):
        return starts, starts, starts, starts
    new = np.flatnonzero(np.r_[True, (place[starts[1:]] != place[starts[:-1]]) | (starts[1:] != starts[:-1] + 1)])
    first, last = starts[new], starts[np.r_[new[1:], len(starts)] - 1]
    at = place[first]
    run = hashes.substrings(first, last + window) + (at - first).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return first, last, hashes.substrings(at, at + digit).view(np.int64), run.view(np.int64)


def _emit(window: int, digit: int):
    """Map documents (doc_id, text, and runs of windows still to sort, if any) to their suffixes."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[int, int, bytes, np.ndarray]] = []

        def sort() -> pa.RecordBatch:
            ids, shifts, parts, masks = zip(*waiting)
            ends = np.cumsum([len(p) for p in parts])
            waiting.clear()
            first, last, *keys = suffixes(np.frombuffer(b"".join(parts), np.uint8), window, digit, np.concatenate(masks))
            part = np.searchsorted(ends, first, side="right")
            shift = np.array(shifts)[part] - np.r_[0, ends][part]
            columns = [np.array(ids)[part], (first + shift).astype(np.int32), (last + shift).astype(np.int32), *keys]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "first", "last", "digit", "run"])

        size = 0
        for read in batches:
            for row, doc_id in enumerate(read.column(0).to_pylist()):
                data = read.column(1)[row].as_py()
                allowed = np.ones(len(data), bool)
                if read.num_columns > 2:
                    allowed[:] = False
                    for run in read.column(2)[row].as_py():
                        allowed[run["first"] : run["last"] + 1] = True
                allowed[len(data) - window + 1 :] = False
                # Long texts are sorted in parts that overlap, so that each window is in one part.
                step = LONGEST // 2 - window
                for shift in range(0, len(data) - window + 1, step):
                    part, mask = data[shift : shift + step + window - 1], allowed[shift : shift + step + window - 1].copy()
                    mask[step:] = False
                    if not mask.any():
                        continue
                    if size + len(part) > LONGEST:
                        yield sort()
                        size = 0
                    waiting.append((doc_id, shift, part, mask))
                    size += len(part)
        if waiting:
            yield sort()

    return rows


def repeated_windows(docs: DataFrame, window: int = 200, digits: tuple[int, ...] = (64, 168)) -> tuple[DataFrame, DataFrame]:
    """Runs of repeated windows (doc_id, first, last start), and the texts of the documents they may be in.

    A window is repeated if its bytes also start anywhere else, in the same document or
    in another.  ``digits`` are the depths of the passes before the last one.
    """
    ship_package(docs.sparkSession)
    texts = docs.where(f"doc_id is not null and octet_length(text) >= {window}").selectExpr("cast(doc_id as long) doc_id", "cast(text as binary) text")
    found, runs = [], None
    for digit in (*digits, window):
        todo = texts if runs is None else texts.join(runs.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("runs")), "doc_id")
        sorted_ = todo.mapInArrow(_emit(window, digit), SUFFIXES)
        groups = sorted_.groupBy("digit").agg(F.count("*").alias("n"), F.min("run").alias("least"), F.max("run").alias("most"))
        groups = groups.where("n > 1").select("digit", (F.col("least") == F.col("most")).alias("equal"))
        shared = saved(sorted_.join(groups, "digit").select("doc_id", "first", "last", "run", "equal"), "shared-suffixes")
        found.append(shared.where("equal"))
        if digit == window:
            break
        # Of equal runs in a group that holds others too, all are repeated, and one goes on to meet the others.
        mixed = shared.where("not equal")
        kinds = mixed.groupBy("run").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "first", "last")).alias("one"))
        found.append(mixed.join(kinds.where("n > 1").select("run"), "run"))
        if runs is None:
            texts = saved(texts.join(shared.select("doc_id").distinct(), "doc_id", "left_semi"), "texts-with-shared-suffixes")
        runs = kinds.select("one.*")
    every = found[0].select("doc_id", "first", "last")
    for more in found[1:]:
        every = every.unionByName(more.select("doc_id", "first", "last"))
    return every, texts


def _cut(window: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for read in batches:
            spans, kept = [], []
            for data, runs in zip(read.column(1), read.column(2).to_pylist()):
                data, merged = data.as_py(), []
                for first, end in sorted((run["first"], run["last"] + window) for run in runs):
                    if merged and first <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], end)
                    else:
                        merged.append([first, end])
                edges = [0, *(edge for span in merged for edge in span), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                spans.append([{"start": a, "end": b} for a, b in merged])
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([read.column(0), pa.array(kept, pa.binary()), pa.array(spans, kind)], ["doc_id", "kept", "spans"])

    return rows


def _whole_characters(data: bytes, start: int, end: int) -> tuple[int, int]:
    """Shrink a span of UTF-8 bytes to the characters that lie wholly in it."""
    while start < end and data[start] & 0xC0 == 0x80:
        start += 1
    while start < end < len(data) and data[end] & 0xC0 == 0x80:
        end -= 1
    return start, end


@F.pandas_udf(StringType())
def text_without(texts: pd.Series, spans: pd.Series) -> pd.Series:
    """Texts without spans of their bytes (start, end), in order; a character that is only partly in a span stays."""
    out = []
    for text, of_text in zip(texts, spans):
        if text is not None and of_text is not None and len(of_text):
            data = text.encode()
            edges = [0, *(edge for span in of_text for edge in _whole_characters(data, span["start"], span["end"])), len(data)]
            text = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])).decode()
        out.append(text)
    return pd.Series(out, dtype=object)


def cut_repeats(docs: DataFrame, window: int = 200) -> DataFrame:
    """The documents that hold repeated passages: doc_id, the bytes kept, and the spans removed.

    Every byte that lies in a repeated window of ``window`` bytes is removed, in all
    copies.  Documents that are not in the result keep their whole text: those without
    repeats, shorter than a window, empty, null, or without an id.  Of a row that occurs
    twice, everything is repeated.  Rows of one doc_id must have one text.
    """
    runs, texts = repeated_windows(docs, window)
    runs = runs.groupBy("doc_id").agg(F.collect_set(F.struct("first", "last")).alias("runs"))
    return texts.join(runs, "doc_id").mapInArrow(_cut(window), "doc_id long, kept binary, spans array<struct<start: int, end: int>>")
