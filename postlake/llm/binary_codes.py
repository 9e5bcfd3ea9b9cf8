"""Approximate nearest neighbours by multi-index hashing of learned binary codes.

A rotation learned from a sample turns vectors into bits: the signs of their components after
it.  A code is split into substrings, and every shard of the vectors indexes each of them.  Two
codes that differ in at most r bits differ in few bits of some substring (the pigeonhole
principle), so probing the substrings near the query's own finds every code within that
radius.  What is found is ranked by the distance of the vectors themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlake.llm.common import saved
from postlake.session import ship_package

SHARD = "dim long, ids binary, vectors binary, codes binary"
FOUND = "query_id long, vec_id long, distance double"
#: Bits of a substring, and of the longest code.
PART, BITS = 8, 64
#: Results that a task holds before it passes them on.
HELD = 1 << 20
_VALUES = np.arange(256, dtype=np.uint8)
_APART = np.bitwise_count(_VALUES[:, None] ^ _VALUES)


def as_rows(vectors: pa.Array, ids: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Usable vectors with their ids: neither null nor zero, and all components finite."""
    for vec_id, row in zip(ids.to_pylist(), vectors):
        values = row.values
        if vec_id is None or values is None or values.null_count:
            continue
        x = values.to_numpy(zero_copy_only=False)
        if np.isfinite(x).all() and x.any():
            yield vec_id, x


@dataclass
class Coder:
    """Turns vectors of one dimension into codes, and knows how far apart the codes of neighbours are."""

    centre: np.ndarray
    rotation: np.ndarray
    radius: int

    @classmethod
    def learn(cls, sample: np.ndarray, k: int, recall: float, rounds: int = 30) -> Coder:
        """Fit to a sample: rotate its main directions so that their signs keep most of the vectors.

        ``radius`` is the number of bits within which a share ``recall`` of the ``k`` nearest
        neighbours in the sample lie.  Neighbours among all vectors are nearer than those.
        """
        centre = sample.mean(0)
        x = sample - centre
        bits = min(x.shape[1], BITS)
        axes = np.linalg.svd(x.T @ x)[0][:, :bits]
        turn = np.linalg.qr(np.random.default_rng(0).normal(size=(bits, bits)))[0]
        flat = x @ axes
        for _ in range(rounds):
            left, _, right = np.linalg.svd(np.sign(flat @ turn).T @ flat)
            turn = (left @ right).T
        coder = cls(centre, axes @ turn, bits)
        asked = np.arange(0, len(x), max(len(x) // 500, 1))
        codes = coder.codes(sample)
        apart = []
        for i in asked:
            distance = ((x - x[i]) ** 2).sum(1)
            distance[i] = np.inf
            near = np.argpartition(distance, min(k, len(x)) - 1)[:k]
            apart.append(_differences(codes[near[near != i]], codes[i]))
        apart = np.concatenate(apart)
        coder.radius = int(np.quantile(apart, recall, method="higher")) if len(apart) else bits
        return coder

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """One row of bytes per vector; each byte is a substring of its code."""
        return np.packbits((vectors - self.centre) @ self.rotation > 0, axis=1)


def _differences(codes: np.ndarray, code: np.ndarray) -> np.ndarray:
    return np.bitwise_count(codes ^ code).sum(1, dtype=np.int64)


class MultiIndex:
    """The codes of one shard, listed by the value of each of their substrings."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self._order = np.argsort(codes, axis=0, kind="stable")
        self._first = np.stack([np.searchsorted(part[order], np.arange(257)) for part, order in zip(codes.T, self._order.T)])

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Places of all codes that differ from ``code`` in at most ``radius`` bits."""
        parts = len(code)
        found = np.zeros(len(self.codes), bool)
        for part, value in enumerate(code):
            # Were all parts further apart than this, the differences would add up to more than the radius.
            reach = radius // parts - (part > radius % parts)
            for near in np.flatnonzero(_APART[value] <= reach):
                found[self._order[self._first[part, near] : self._first[part, near + 1], part]] = True
        places = np.flatnonzero(found)
        return places[_differences(self.codes[places], code) <= radius]

    def at_least(self, code: np.ndarray, radius: int, k: int) -> np.ndarray:
        """As :meth:`within`, in a radius that grows until it holds ``k`` codes or all there are."""
        places = self.within(code, radius)
        while len(places) < min(k, len(self.codes)):
            radius += len(code)
            places = self.within(code, radius)
        return places


def _shards(coders: dict[int, Coder], size: int):
    """Map vectors to shards of at most ``size`` vectors of one dimension, with their codes."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, dict[int, np.ndarray]] = {}

        def shard(dim: int) -> pa.RecordBatch:
            ids, vectors = zip(*waiting.pop(dim).items())
            x = np.stack(vectors)
            codes = coders[dim].codes(x) if dim in coders else np.zeros((len(x), 1), np.uint8)
            packed = dim, np.array(ids, "<i8").tobytes(), x.astype("<f8").tobytes(), codes.tobytes()
            return pa.RecordBatch.from_pylist([dict(zip(("dim", "ids", "vectors", "codes"), packed))])

        for read in batches:
            for vec_id, x in as_rows(read.column(1), read.column(0)):
                held = waiting.setdefault(len(x), {})
                held[vec_id] = x
                if len(held) == size:
                    yield shard(len(x))
        for dim in list(waiting):
            yield shard(dim)

    return rows


def _best(ids: np.ndarray, distances: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, distances))[:k]
    return ids[order], distances[order]


def _probe(radii: dict[int, int], k: int):
    """Map pairs of a shard and a block of queries to the nearest vectors found for each query."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        last, index = None, None

        def found() -> pa.RecordBatch:
            asked = np.repeat(np.array(list(best), np.int64), [len(ids) for ids, _ in best.values()])
            ids, distances = (np.concatenate(part) for part in zip(*best.values()))
            best.clear()
            return pa.RecordBatch.from_arrays([pa.array(asked), pa.array(ids), pa.array(distances)], ["query_id", "vec_id", "distance"])

        for read in batches:
            for row in read.to_pylist():
                ids, q_ids = np.frombuffer(row["ids"], "<i8"), np.frombuffer(row["q_ids"], "<i8")
                vectors = np.frombuffer(row["vectors"], "<f8").reshape(len(ids), -1)
                queries = np.frombuffer(row["q_vectors"], "<f8").reshape(len(q_ids), -1)
                if row["ids"] != last:
                    last, index = row["ids"], MultiIndex(np.frombuffer(row["codes"], np.uint8).reshape(len(ids), -1))
                q_codes = np.frombuffer(row["q_codes"], np.uint8).reshape(len(q_ids), -1)
                for query_id, query, code in zip(q_ids.tolist(), queries, q_codes):
                    # One more than asked for, as the query may find itself.
                    places = index.at_least(code, radii.get(row["dim"], 0), k + 1)
                    places = places[ids[places] != query_id]
                    near = ids[places], np.sqrt(((vectors[places] - query) ** 2).sum(1))
                    if query_id in best:
                        near = tuple(np.concatenate(both) for both in zip(best[query_id], near))
                    best[query_id] = _best(*near, k)
                if len(best) * k >= HELD:
                    yield found()
        if best:
            yield found()

    return rows


def learn_coders(vectors: DataFrame, k: int, recall: float, sample: int) -> dict[int, Coder]:
    """A coder for every dimension with enough vectors in a sample of at most about ``sample`` vectors, by a hash of their ids."""
    buckets = 1 << 30
    share = sample / max(vectors.count(), 1)
    chosen = vectors.where(F.pmod(F.xxhash64(F.lit("codes"), "vec_id"), F.lit(buckets)) < int(min(share, 1) * buckets))
    by_dim: dict[int, list[np.ndarray]] = {}
    table = chosen.toArrow()
    for _, x in as_rows(table.column(1).combine_chunks(), table.column(0)):
        by_dim.setdefault(len(x), []).append(x)
    return {dim: Coder.learn(np.stack(rows), k, recall) for dim, rows in by_dim.items() if len(rows) > k}


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 10, recall: float = 0.97, sample: int = 20_000, shard: int = 8192, lanes: int = 64
) -> DataFrame:
    """The ``k`` nearest vectors found for each query by Euclidean distance: query_id, rank, vec_id, distance.

    ``vectors`` has vec_id and embedding; a query's candidates are all vectors of its dimension
    but those with its own id.  All vectors are indexed; ``sample`` only bounds how many the
    codes are learned from.  ``recall`` is the share of true neighbours that the search
    radius should hold.  A query always gets ``k`` vectors, or all candidates if there are
    fewer; ties go to the smaller id.  Vectors that are null, zero, or hold a null or
    non-finite component take no part; repeated rows count once; other columns are ignored.

    Shards are dealt to ``lanes``, and blocks of queries go to every lane, so a task holds one
    shard and one block however many vectors are alike.
    """
    ship_package(vectors.sparkSession)
    vectors = vectors.selectExpr("cast(vec_id as long) vec_id", "cast(embedding as array<double>) embedding")
    coders = learn_coders(vectors, k, recall, sample)
    shards = saved(vectors.mapInArrow(_shards(coders, shard), SHARD), "code-shards")
    asked = vectors.where(is_query).mapInArrow(_shards(coders, 1024), SHARD)
    asked = asked.select("dim", *[F.col(c).alias(f"q_{c}") for c in ("ids", "vectors", "codes")])
    asked = asked.withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))))
    dealt = shards.withColumn("lane", F.pmod(F.xxhash64("ids"), F.lit(lanes)).cast("int"))
    near = dealt.join(asked, ["lane", "dim"]).mapInArrow(_probe({dim: c.radius for dim, c in coders.items()}, k), FOUND)
    near = near.groupBy("query_id", "vec_id").agg(F.min("distance").alias("distance"))
    ranked = near.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "distance")
