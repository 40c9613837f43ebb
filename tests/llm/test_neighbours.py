"""Nearest vectors against brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tiegraph.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute_force(rows, queries, k):
    ids = np.array([i for i, _ in rows])
    vectors = np.array([v for _, v in rows], np.float32).astype(float)
    out = {}
    for q in queries:
        scores = vectors @ vectors[ids == q][0]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:k]
        out[q] = [(int(ids[i]), scores[i]) for i in order]
    return out


def found(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def test_recall_and_exact_scores(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST_SIZE", 150)
    monkeypatch.setattr(neighbours, "CELL", 400)
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 60)
    rng = np.random.default_rng(9)
    centres = rng.standard_normal((12, 40)) * 2
    vectors = [(centres[i % 12] + rng.standard_normal(40)) * rng.uniform(0.5, 2) for i in range(3000)]
    rows = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    got = found(neighbours.nearest_vectors(table, table.where("vec_id % 20 = 0"), 10))
    want = brute_force(rows, range(0, 3000, 20), 10)
    assert got.keys() == want.keys()
    hits = [len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want]
    assert np.mean(hits) / 10 >= 0.9
    exact = {q: dict(brute_force(rows, [q], 3000)[q]) for q in (0, 20)}
    assert all(abs(exact[q][i] - score) < 1e-9 for q in exact for i, score in got[q])


def test_one_very_long_vector_hides_no_neighbours(spark):
    rng = np.random.default_rng(12)
    vectors = rng.standard_normal((3000, 32))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    vectors[7] *= 10_000
    rows = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    got = found(neighbours.nearest_vectors(table, table.where("vec_id % 50 = 0"), 10))
    want = brute_force(rows, range(0, 3000, 50), 10)
    assert np.mean([len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want]) >= 9


def test_copies_ties_and_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0, 0.0, 2.0]) for i in range(1, 300)] + [(400 + i, [float(i), 1.0, 0.0]) for i in range(5)]
    odd = [(500, None), (501, [0.0, 0.0, 0.0]), (502, [1.0, nan, 0.0]), (503, [1.0, inf, 0.0]), (504, [1.0, None, 0.0]),
           (505, [1.0]), (506, []), (None, [1.0, 0.0, 2.0]), rows[0]]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], SCHEMA)
    got = found(neighbours.nearest_vectors(table, table, 4))
    want = brute_force(rows, [i for i, _ in rows], 4)
    assert got == want


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0], "x"), (2, [2.0, 1.0], "x"), (3, [3.0, 1.0], "x")], SCHEMA)
    assert found(neighbours.nearest_vectors(table, table.where("vec_id = 1"), 20)) == {1: [(3, 5.0), (2, 4.0)]}
    assert neighbours.nearest_vectors(table.limit(0), table, 20).count() == 0
    assert neighbours.nearest_vectors(table, table.where(F.lit(False)), 20).count() == 0
