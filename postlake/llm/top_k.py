"""Exact top-k search by inner product, as matrix products of query tiles and vector tiles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlake.session import ship_package

TILES = "ids binary, vectors binary, dim long"
#: Largest sum that a 64-bit float holds exactly.
EXACT = 2.0**53


def tiles(vectors: DataFrame, scale: float, rows_per_tile: int) -> DataFrame:
    """Vectors (vec_id, embedding) as whole numbers ``floor(scale * x)``, packed in tiles of equal dimension.

    Vectors that are null, or hold a null or non-finite component, are left out.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[int, np.ndarray]]] = {}

        def tile(dim: int) -> pa.RecordBatch:
            ids, rows = zip(*waiting.pop(dim))
            packed = np.array(ids, "<i8").tobytes(), np.stack(rows).astype("<f8").tobytes(), dim
            return pa.RecordBatch.from_pylist([dict(zip(("ids", "vectors", "dim"), packed))])

        for read in batches:
            for vec_id, row in zip(read.column(0).to_pylist(), read.column(1)):
                values = row.values
                if values is None or values.null_count or vec_id is None:
                    continue
                x = values.to_numpy(zero_copy_only=False)
                if not np.isfinite(x).all():
                    continue
                rows = waiting.setdefault(len(x), [])
                rows.append((vec_id, np.floor(scale * x)))
                if len(rows) == rows_per_tile:
                    yield tile(len(x))
        for dim in list(waiting):
            yield tile(dim)

    return vectors.selectExpr("cast(vec_id as long) vec_id", "cast(embedding as array<double>) embedding").mapInArrow(pack, TILES)


def best_of_tile(k: int):
    """Map joined tiles to the k best candidates of each query in the tile."""

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for read in batches:
            for row in read.to_pylist():
                q_ids, c_ids = np.frombuffer(row["q_ids"], "<i8"), np.frombuffer(row["ids"], "<i8")
                q = np.frombuffer(row["q_vectors"], "<f8").reshape(len(q_ids), -1)
                c = np.frombuffer(row["vectors"], "<f8").reshape(len(c_ids), -1)
                order = np.argsort(c_ids, kind="stable")
                c_ids, c = c_ids[order], c[order]
                if q.size and c.size and np.abs(q).max() * np.abs(c).max() * q.shape[1] >= EXACT:
                    q, c = q.astype(np.int64), c.astype(np.int64)
                score = (q @ c.T).astype(np.int64)
                own = q_ids[:, None] == c_ids[None, :]
                # Partial selection: everything above the k-th score, then the smallest ids that reach it.
                score[own] = np.iinfo(np.int64).min
                keep = min(k, len(c_ids))
                least = np.partition(score, len(c_ids) - keep, axis=1)[:, len(c_ids) - keep]
                above, level = score > least[:, None], score == least[:, None]
                chosen = (above | level & (np.cumsum(level, axis=1) <= keep - above.sum(axis=1)[:, None])) & ~own
                at, which = np.nonzero(chosen)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(q_ids[at]), pa.array(c_ids[which]), pa.array(score[at, which]), pa.array(np.full(len(at), row["lane"], np.int32))],
                    ["query_id", "vec_id", "score", "lane"],
                )

    return select


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, scale: float = 64, tile: int = 2048, lanes: int = 64) -> DataFrame:
    """For each query, the ``k`` candidates with the highest inner products: query_id, rank, vec_id, score.

    Candidates are all vectors of the query's dimension but those with its own id; ties
    go to the smaller id, and a query with fewer candidates gets all of them.  Every
    query tile is sent to each of the ``lanes`` that candidate tiles are dealt to, so no
    task holds more than one pair of tiles.  The best of each tile are merged per lane
    and then over all lanes.  Scores must fit in 64 bits.
    """
    ship_package(vectors.sparkSession)
    candidates = tiles(vectors, scale, tile).withColumn("lane", F.pmod(F.xxhash64("ids"), F.lit(lanes)).cast("int"))
    queries = (
        tiles(vectors.where(is_query), scale, tile)
        .select(F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors"), "dim")
        .withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))))
    )
    best = candidates.join(queries, ["lane", "dim"]).mapInArrow(best_of_tile(k), "query_id long, vec_id long, score long, lane int")
    order = [F.desc("score"), "vec_id"]
    for keys in (["query_id", "lane"], ["query_id"]):
        ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
        best = ranked.where(F.col("rank") <= k)
    return best.select("query_id", "rank", "vec_id", "score")
