"""Whitening against numpy's full eigendecomposition. All vectors are made up."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from tiegraph.llm import whitening


def test_counts_match_the_spectrum():
    rng = np.random.default_rng(1)
    for size in (1, 2, 5, 30):
        a = rng.normal(size=(size, size))
        a = a + a.T
        if size == 5:
            np.fill_diagonal(a, 0)                      # needs double pivots
        values = np.linalg.eigvalsh(a)
        for shift in [-100, 0, 100, *(values[:-1] + values[1:]) / 2]:
            assert whitening.count_above(a, shift) == (values > shift).sum()


@pytest.mark.parametrize("spectrum", [
    [9, 5, 4, 3.9, 1, 0.5], [7, 7, 7, 2, 1], [3, 3 - 1e-9, 3 - 2e-9, 1, 0], [5, 0, 0, 0], [2.5], [0, 0, 0]])
def test_eigenpairs(spectrum):
    basis = np.linalg.qr(np.random.default_rng(2).normal(size=(len(spectrum),) * 2))[0]
    matrix = basis * spectrum @ basis.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = whitening.leading_eigenpairs(matrix, 4)
    want = [v for v in spectrum if v > 0][:4]
    assert np.allclose(values, want, rtol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(len(want)), atol=1e-10)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12 * max(sum(spectrum), 1))


def test_rows_match_numpy(spark):
    rng = np.random.default_rng(3)
    data = (rng.normal(size=(300, 6)) * [3, 2, 1.5, 1, 0.5, 0.1] + 1).round(3)
    rows = [(i, [float(c) for c in v], 0) for i, v in enumerate(data)]
    rows += [(0, rows[0][1], 0), (900, rows[5][1], 0), (None, rows[6][1], 0)]
    odd = [(901, None, 0), (902, [], 0), (903, [1.0] * 5 + [None], 0), (904, [float("nan")] + [1.0] * 5, 0),
           (905, [float("inf")] + [1.0] * 5, 0), (906, [1.0, 2.0], 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, x int")
    got = whitening.whiten(table).collect()
    grid = np.array([np.floor(np.array(v) * 256) for _, v, _ in rows])
    fit = np.unique(grid, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    covariance = centred.T @ centred / n
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:4], vectors[:, ::-1][:, :4]
    found = defaultdict(list)
    for r in got:
        found[r.vec_id].append(r)
    assert len(got) == 4 * len(rows) and {r.n for r in got} == {n} and got[0].identity_error < 1e-9
    signs = np.ones(4)
    for i, (vec_id, _, _) in enumerate(rows):
        white = (grid[i] - sums / n) @ vectors / np.sqrt(values)
        for r in found[vec_id]:
            k = r.component - 1
            if i == 0:
                signs[k] = np.sign(white[k] * r.whitened)
            assert np.isclose(r.whitened, white[k] * signs[k], atol=1e-9)
            assert int(r.deviation) == sum(int(n * a - b) ** 2 for a, b in zip(grid[i], sums))
            assert np.isclose(r.explained, values[k] / np.trace(covariance))


def test_tables_without_variance(spark):
    for rows in ([], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        got = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
        assert got.count() == 0 and "whitened" in got.columns
