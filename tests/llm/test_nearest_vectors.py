"""Nearest vectors against comparing every query with every row."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from tenderlens.llm.nearest_vectors import learn_router, nearest_neighbours, units

COLUMNS = "vec_id long, embedding array<float>, label int, query string, score string, part string, _vector int"


def frame(spark, rows):
    return spark.createDataFrame([(i, v, 1, "x", "y", "z", 2) for i, v in rows], COLUMNS)


def nearest_of_all(rows, k=5):
    """Per query id its best (id, cosine), by the definition."""
    known = {i: np.array(v, np.float64) for i, v in rows}
    want = {}
    for q in (i for i in known if i % 50 == 0):
        scored = [(-(v @ known[q]) / math.sqrt((v @ v) * (known[q] @ known[q])), i) for i, v in known.items() if i != q]
        want[q] = [(i, -s) for s, i in sorted(scored)[:k]]
    return want


def answers(found):
    got = {}
    for r in sorted(found.collect(), key=lambda r: r["rank"]):
        got.setdefault(r["query_id"], []).append((r["id"], r["score"]))
        assert r["rank"] == len(got[r["query_id"]])
    return got


def test_small_tables_are_searched_whole(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.standard_normal(6).astype(np.float32).tolist()) for i in range(120)]
    rows += [(i, rows[50][1]) for i in range(200, 212)]  # ties
    odd = [(150, None), (250, [0.0] * 6), (300, [math.nan] * 6), (350, [None] * 6), (None, rows[3][1]), rows[50], rows[7]]
    got = answers(nearest_neighbours(frame(spark, rows + odd).repartition(3), F.col("vec_id") % 50 == 0))
    want = nearest_of_all(rows)
    assert {q: [i for i, _ in x] for q, x in got.items()} == {q: [i for i, _ in x] for q, x in want.items()}
    assert all(abs(s - t) < 1e-12 for q in want for (_, s), (_, t) in zip(got[q], want[q], strict=True))


def test_learned_partitions_find_nine_in_ten(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((40, 16))
    vectors = centres[rng.integers(0, 40, 4000)] + 0.5 * rng.standard_normal((4000, 16))
    rows = list(enumerate(vectors.astype(np.float32).tolist()))
    assert learn_router(units(frame(spark, rows).toPandas()["embedding"])).n_probe < 16
    got = answers(nearest_neighbours(frame(spark, rows).repartition(4), F.col("vec_id") % 50 == 0, block_rows=90))
    want = nearest_of_all(rows)
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.9 * sum(map(len, want.values())) and all(len(got[q]) == 5 for q in want)


def test_empty_and_lonely_rows(spark):
    asks = F.col("vec_id") % 50 == 0
    assert nearest_neighbours(frame(spark, []), asks).count() == 0
    assert nearest_neighbours(frame(spark, [(0, [1.0, 2.0])]), asks).count() == 0
    assert answers(nearest_neighbours(frame(spark, [(0, [1.0]), (1, [2.0, 0.0])]), asks)) == {0: [(1, 1.0)]}
