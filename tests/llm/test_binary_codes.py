"""Search by binary codes against a comparison of all vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from postlake.llm import binary_codes


def test_probing_finds_every_code_within_the_radius():
    codes = np.random.default_rng(1).integers(0, 256, (3000, 4), dtype=np.uint8)
    codes[:1000] = codes[0]
    index = binary_codes.MultiIndex(codes)
    for radius in (0, 1, 3, 6, 9, 14, 32):
        for code in codes[[0, 1500, 2999]]:
            want = [i for i, other in enumerate(codes) if sum(int(x).bit_count() for x in other ^ code) <= radius]
            assert index.within(code, radius).tolist() == want
    assert len(index.at_least(codes[2000], 0, 50)) >= 50


def test_neighbours_are_found(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 24))
    vectors[:900] = vectors[0]  # a large group of copies
    vectors[900:1200] = vectors[900] + rng.normal(scale=1e-3, size=(300, 24))
    rows = [(i, x.tolist(), i) for i, x in enumerate(vectors)]
    odd = [(5000, None), (5100, [0.0] * 24), (5200, [1.0, None]), (5300, [float("nan")] * 24), (None, [1.0] * 24), (5400, [1.0, 2.0]), (5500, [2.0, 2.0])]
    rows += [(i, x, None) for i, x in odd] + [rows[1300]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank int").repartition(5)
    found = binary_codes.nearest(table, F.col("vec_id") % 100 == 0, k=10, shard=700, lanes=3).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append((r.rank, r.distance, r.vec_id))
    assert set(got) == {*range(0, 3000, 100), 5400, 5500}
    hits = 0
    for query in range(0, 3000, 100):
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(1))
        distance[query] = np.inf
        want = np.lexsort((np.arange(3000), distance))[:10]
        assert [rank for rank, *_ in got[query]] == list(range(1, 11)) and got[query] == sorted(got[query])
        assert all(abs(distance[i] - d) < 1e-12 for _, d, i in got[query])
        hits += len(set(want) & {i for *_, i in got[query]})
        if query < 900:
            assert [i for *_, i in got[query]] == want.tolist()
    assert hits >= 0.9 * 300
    assert [(rank, i) for rank, _, i in got[5400]] == [(1, 5500)]
    assert binary_codes.nearest(table.limit(0), F.lit(True)).count() == 0
