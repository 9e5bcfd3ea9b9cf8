"""Pack tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from postlake.llm.encoding import Encoder
from postlake.session import ship_package

SEPARATOR = np.array([0], "<u4").tobytes()
PIECES = "doc_id long, start long, length long, doc_tokens long, token_ids binary, sequence_id long, offset long"


class Windows:
    """Partly filled windows, and the level array that says how many there are of each fill level.

    A piece goes to the level where the sum of the squared counts of partly filled
    windows comes out smallest (the sum-of-squares rule), so that windows of every
    level stay at hand and fill up exactly.
    """

    def __init__(self, size: int):
        self.size = size
        self.counts = np.zeros(size + 1, np.int64)
        self.open: dict[int, list[list[tuple]]] = {}

    def add(self, piece: tuple, length: int) -> list[tuple] | None:
        """Place a piece; the pieces of its window if that is now full."""
        size, counts = self.size, self.counts
        if length == size:
            return [piece]
        # Moving a window from level h to h + length changes the sum by 2 * (counts[h + length] - counts[h]) + 2;
        # a full window leaves the sum, a new window only enters it.
        change = 2 * (counts[length:] - counts[: size + 1 - length]) + 2
        change[-1] -= 1
        change[counts[: size + 1 - length] == 0] = np.iinfo(np.int64).max
        change[0] = 2 * counts[length] + 1
        level = int(change.argmin())
        window = self.open[level].pop() if level else []
        counts[level] -= level > 0
        window.append(piece)
        if level + length == size:
            return window
        counts[level + length] += 1
        self.open.setdefault(level + length, []).append(window)
        return None

    def close(self) -> Iterator[list[tuple]]:
        """Empty the windows still open into each other, cutting pieces where one is full."""
        window, room = [], self.size
        for _, windows in sorted(self.open.items(), reverse=True):
            for doc, start, ids, total in (piece for pieces in windows for piece in pieces):
                while ids:
                    part, ids = ids[: 4 * room], ids[4 * room :]
                    window.append((doc, start, part, total))
                    start, room = start + len(part) // 4, room - len(part) // 4
                    if not room:
                        yield window
                        window, room = [], self.size
        if window:
            yield window


def pack(docs: DataFrame, tokenizer_dir: str, size: int = 1024) -> DataFrame:
    """Pieces of all documents, placed in sequences of at most ``size`` tokens.

    A document is its ids and a closing id 0; whole windows are cut off a long one and
    the rest is placed online.  Each partition packs its own documents, without a
    shuffle, and leaves at most one window partly filled.  A null or empty text is the
    closing id alone; repeated rows are packed once each; no rows give no pieces; other
    columns are ignored.  ``token_ids`` holds little-endian unsigned 32-bit ids.
    """
    ship_package(docs.sparkSession)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, windows = Encoder(tokenizer_dir), Windows(size)
        sequence = TaskContext.get().partitionId() << 40
        out: list[tuple] = []

        def emit(window: list[tuple]) -> None:
            nonlocal sequence
            offset = 0
            for doc, start, ids, total in window:
                out.append((doc, start, len(ids) // 4, total, ids, sequence, offset))
                offset += len(ids) // 4
            sequence += 1

        def batch() -> pa.RecordBatch:
            kinds = [pa.int64()] * 4 + [pa.binary()] + [pa.int64()] * 2
            names = [part.split()[0] for part in PIECES.split(", ")]
            made = pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)
            out.clear()
            return made

        for read in batches:
            for doc, text in zip(read.column(0).to_pylist(), read.column(1)):
                ids = encoder.encode(text.as_py()) + SEPARATOR
                total = len(ids) // 4
                for start in range(0, total, size):
                    part = ids[4 * start : 4 * (start + size)]
                    if full := windows.add((doc, start, part, total), len(part) // 4):
                        emit(full)
                if len(out) >= 2000:
                    yield batch()
        for window in windows.close():
            emit(window)
        if out:
            yield batch()

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(rows, PIECES)
