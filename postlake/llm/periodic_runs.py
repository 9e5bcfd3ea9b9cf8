"""Find periodic runs of words, such as a phrase or a table row repeated over and over, and collapse them.

Runs are proposed by string synchronising sets.  For every power of two, a set of places is
selected by hashes of the words that follow, so that equal stretches of words get the same
places.  Two neighbouring places with equal contexts propose the distance between them as a
period.  Each set omits regions with a far smaller period, where it would select too many
places: their periods were found at smaller scales, and the smallest periods by comparing the
words a few places apart.  Every proposal is checked word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.llm.rolling import mix
from postlake.session import ship_package

#: How often the period must fit into a run, and how many words a run must have.
REPEATS, LEAST = 4, 6
#: Periods below this one are found by direct comparison; a power of two.
SMALL = 8
#: Words that are searched at once, unless one text has more.
WORDS_AT_ONCE = 1 << 19
#: Different words whose numbers a worker remembers.
REMEMBERED = 1 << 20
_NEVER = np.iinfo(np.uint64).max

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _stretches(equal: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the stretches of True."""
    edges = np.flatnonzero(np.diff(np.r_[False, equal, False]))
    return edges[::2], edges[1::2] - edges[::2]


def _is_smallest(words: np.ndarray, start: int, period: int) -> bool:
    """No smaller period fits a stretch of at least two periods: one that did would divide this one."""
    root = words[start : start + period]
    return not any(period % part == 0 and (root[part:] == root[:-part]).all() for part in range(1, period // 2 + 1))


def _runs_of(words: np.ndarray, period: int) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) whose smallest period is ``period``."""
    starts, lengths = _stretches(words[period:] == words[:-period])
    long = lengths >= (REPEATS - 1) * period
    found = zip(starts[long].tolist(), (lengths[long] + period).tolist())
    return [(start, length, period) for start, length in found if _is_smallest(words, start, period)]


def _least_of(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest value of each window of ``width`` neighbours."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, _NEVER)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1 : width - 1 + n])


def _proposals(names: np.ndarray, contexts: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the synchronising set at ``scale``, and the distance of each to the next with an equal context.

    ``names`` are hashes of ``scale`` words (the highest value where they are omitted) and
    ``contexts`` of twice as many.  A place is selected if the smallest name of the next
    ``scale + 1`` places is at either end of them.
    """
    least = _least_of(names, scale + 1)
    selected = (least != _NEVER) & ((least == names[: len(least)]) | (least == names[scale : scale + len(least)]))
    places = np.flatnonzero(selected[: len(contexts)])
    places = places[np.argsort(contexts[places], kind="stable")]
    same = contexts[places[1:]] == contexts[places[:-1]]
    apart = places[1:] - places[:-1]
    near = same & (apart >= scale) & (apart < 2 * scale)
    return places[:-1][near], apart[near]


def find_runs(words: np.ndarray, ends: np.ndarray) -> list[tuple[int, int, int]]:
    """Runs (start, length, period) in texts laid end to end; ``words`` are numbers, ``ends`` where each text ends.

    The last word of every text must be a number that occurs nowhere else.
    """
    found = {run for period in range(1, min(SMALL, len(words))) for run in _runs_of(words, period)}
    longest = int(np.diff(ends, prepend=0).max(initial=0))
    names, scale = mix(words.astype(np.uint64) + np.uint64(1)), 1
    while REPEATS * scale <= longest and len(names) > scale:
        # Names of twice as many words, from two neighbours.
        contexts = mix(names[:-scale] * np.uint64(0x9E3779B97F4A7C15) + names[scale:])
        if scale >= SMALL and len(contexts) > 2 * scale:
            kept = names.copy()
            for start, length, period in found:
                if REPEATS * period <= scale <= length:
                    kept[start : start + length - scale + 1] = _NEVER
            places, periods = _proposals(kept, contexts, scale)
            # The words of two periods from here on must come again one period later.
            second = places + 2 * periods - 2 * scale
            inside = second + periods < len(contexts)
            places, periods, second = places[inside], periods[inside], second[inside]
            holds = contexts[second] == contexts[second + periods]
            texts = np.searchsorted(ends, places[holds], side="right")
            for text, period in set(zip(texts.tolist(), periods[holds].tolist())):
                first = int(ends[text - 1]) if text else 0
                found |= {(first + start, length, p) for start, length, p in _runs_of(words[first : ends[text]], period)}
        names, scale = contexts, 2 * scale
    return [run for run in found if run[1] >= LEAST]


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    waiting: list[tuple[int | None, list[bytes]]] = []

    def searched() -> pa.RecordBatch:
        sizes = np.array([len(words) + 1 for _, words in waiting])
        ends = np.cumsum(sizes)
        codes = np.empty(ends[-1], np.int64)
        for (_, words), end, size in zip(waiting, ends.tolist(), sizes.tolist()):
            codes[end - size : end - 1] = np.fromiter(map(numbers.__getitem__, words), np.int64, size - 1)
        codes[ends - 1] = -1 - np.arange(len(ends))
        by_text: dict[int, list[tuple[int, int, int]]] = {}
        for start, length, period in find_runs(codes, ends):
            text = int(np.searchsorted(ends, start, side="right"))
            by_text.setdefault(text, []).append((start - int(ends[text] - sizes[text]), length, period))
        runs, collapsed = [], []
        for text, (_, words) in enumerate(waiting):
            of_text = sorted(by_text.get(text, ()), key=lambda run: (run[0], run[2]))
            runs.append([{"start": s, "length": n, "period": p} for s, n, p in of_text])
            if of_text:
                kept = np.ones(len(words), bool)
                for start, length, period in of_text:
                    kept[start + period : start + length] = False
                words = [words[i] for i in np.flatnonzero(kept).tolist()]
            collapsed.append(b" ".join(words))
        columns = [
            pa.array([doc for doc, _ in waiting], pa.int64()),
            pa.array((sizes - 1).tolist(), pa.int64()),
            pa.array(runs, RUNS),
            pa.array(collapsed, pa.binary()),
        ]
        waiting.clear()
        if len(numbers) > REMEMBERED:
            numbers.clear()
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "collapsed"])

    held = 0
    for read in batches:
        for doc, text in zip(read.column(0).to_pylist(), read.column(1)):
            words = (text.as_py() or b"").split()
            waiting.append((doc, words))
            held += len(words) + 1
            if held >= WORDS_AT_ONCE:
                yield searched()
                held = 0
    if waiting:
        yield searched()


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of every text: doc_id, n_words, runs (start, length, period) and the collapsed text.

    Words are what ASCII white space separates, numbered from 0.  A run is a stretch of
    at least six words that repeats with a smallest period at least four times over and
    can't be extended.  ``runs`` are ordered by start, then period.  The collapsed text
    keeps the first period of every run and joins the words that are left by one space.

    There is one row for each row of ``docs``, repeated ones and those without an id
    included; a null or empty text has no words, no runs and an empty collapsed text.
    Other columns are ignored.  A text is searched whole, whatever its length.
    """
    ship_package(docs.sparkSession)
    schema = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed binary"
    found = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as binary) text").mapInArrow(_search, schema)
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))


def summary(found: DataFrame) -> DataFrame:
    """One row per text of :func:`periodic_runs`: its number of runs, the run that repeats most, and checksums.

    Of runs that repeat equally often the first counts, then the one with the smaller
    period; without runs its columns are null.  The checksums tell whether runs or the collapsed text have changed.
    """
    most = F.array_max(
        F.transform(
            "runs",
            lambda run: F.struct(
                (run["length"].cast("double") / run["period"]).alias("times"),
                (-run["start"]).alias("start"),
                (-run["period"]).alias("period"),
                run["length"].alias("length"),
            ),
        )
    )
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise(F.lit(""))
    return found.withColumn("_most", most).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("_most.start")).alias("start"),
        F.col("_most.length").alias("length"),
        (-F.col("_most.period")).alias("period"),
        F.expr("_most.length * 1000 div -_most.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
