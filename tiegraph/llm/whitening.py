"""Whitening of embeddings on their leading principal components, found by spectrum slicing.

The table is reduced to one covariance matrix, whose size depends on the vectors' length alone.
Its leading eigenvalues are isolated one by one: factorising the matrix less a shift as LDLᵀ tells
how many eigenvalues lie above the shift. Rayleigh quotient iteration then converges to the one
isolated, and two more counts certify its number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiegraph.session import staged

# Bunch and Parlett's bound for taking a single diagonal entry as pivot.
SINGLE_PIVOT = (1 + 17 ** 0.5) / 8


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix are greater than ``shift``: the positive ones
    of D in the pivoted factorisation LDLᵀ of the shifted matrix (Sylvester's law of inertia)."""
    rest = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(rest):
        size = np.abs(rest)
        single = int(size.diagonal().argmax())
        row, col = divmod(int(size.argmax()), len(rest))
        if size[row, col] == 0:
            break
        pivots = [single] if size[single, single] >= SINGLE_PIVOT * size[row, col] else [row, col]
        others = np.delete(np.arange(len(rest)), pivots)
        block, side = rest[np.ix_(pivots, pivots)], rest[np.ix_(others, pivots)]
        above += 1 if len(pivots) == 2 else int(block[0, 0] > 0)     # a double pivot has one value of each sign
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(block, side.T)
        rest = (rest + rest.T) / 2
    return above


def leading_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a covariance matrix and their unit eigenvectors
    (columns). Values that are zero up to rounding are left out, so fewer may come back. Equal
    eigenvalues get orthogonal vectors of their common space."""
    size, trace = len(matrix), float(np.trace(matrix))
    noise = 8 * size * np.finfo(float).eps * trace
    values: list[float] = []
    vectors = np.zeros((size, 0))
    while len(values) < min(wanted, size) and count_above(matrix, noise) > len(values):
        number = len(values) + 1
        low, high = noise, trace + noise
        while high - low > noise and (count_above(matrix, low), count_above(matrix, high)) != (number, number - 1):
            middle = (low + high) / 2
            low, high = (middle, high) if count_above(matrix, middle) >= number else (low, middle)
        value, vector = _refined(matrix, low, high, number, vectors, noise)
        if not count_above(matrix, value + noise) < number <= count_above(matrix, value - noise):
            raise ArithmeticError(f"eigenvalue {number} could not be certified")
        values.append(value)
        vectors = np.column_stack([vectors, vector])
    return np.array(values), vectors


def _refined(matrix: np.ndarray, low: float, high: float, number: int, found: np.ndarray,
             noise: float) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration for the eigenvalue isolated between ``low`` and ``high``.

    While the quotient strays out of the interval, the interval is halved and the shift is its middle."""
    vector = np.random.default_rng(number).normal(size=len(matrix))
    shift = (low + high) / 2
    while True:
        try:
            vector = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:                          # the shift is an eigenvalue to the last bit
            shift += noise / 8
            continue
        for _ in range(2):
            vector = vector - found @ (found.T @ vector)
            vector = vector / np.linalg.norm(vector)
        value = float(vector @ matrix @ vector)
        slack = noise if high - low <= noise else 0.0             # equal eigenvalues are never isolated
        if np.linalg.norm(matrix @ vector - value * vector) <= noise and low - slack <= value <= high + slack:
            return value, vector
        if low <= value <= high:
            shift = value
        else:
            middle = (low + high) / 2
            low, high = (middle, high) if count_above(matrix, middle) >= number else (low, middle)
            shift = (low + high) / 2


def on_grid(vector: Column, steps: int) -> Column:
    """The vector's entries in whole steps of 1/``steps``, rounded down; null if the vector or an
    entry is null or not finite."""
    bad = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda c: F.floor(c.cast("double") * steps).cast("long")))


def _sum_over(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all blocks of rows of ``part(block)``, a flat array of a fixed length."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                block = part(batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1))
                total = block if total is None else total + block
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)],
                                             ["pos", "value"])

    sums = rows.mapInArrow(partial, f"pos int, value {kind}").groupBy("pos").agg(F.sum("value").alias("value"))
    return np.array([r["value"] for r in sums.orderBy("pos").collect()])


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 4,
           steps: int = 256) -> DataFrame:
    """Every vector on the leading principal components, each scaled to unit variance.

    Entries are first rounded down to steps of 1/``steps``, so equal vectors can be told and sums
    are exact. Mean and covariance (divisor n) are those of the n distinct vectors. Returns one row
    per row and component: the id, ``component`` (from 1, by falling variance), ``n``, ``deviation``
    (the squared distance from the mean, in steps and times n squared; exact), ``whitened``,
    ``explained`` (the component's share of the variance) and ``identity_error`` (how far the
    whitened vectors' covariance is from the identity). A component's sign is arbitrary but the
    same for all rows.

    Vectors that are null, empty or hold null or non-finite entries take no part, nor do those of
    another length than most have (of equally common lengths, the smaller). Components without
    variance are left out: an empty table, or one of equal vectors, gives no rows. Repeated rows
    come back as often as they were given.
    """
    rows = vectors.select(F.col(id_col).alias("id"), on_grid(F.col(vector_col), steps).alias("x")).where(F.size("x") > 0)
    sizes = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = rows.where(F.size("x") == (sizes["size"] if sizes else 0))
    fit = staged(rows.select("x").distinct(), "distinct_vectors")
    n = fit.count()
    sums = _sum_over(fit, lambda x: x.sum(axis=0), "long")
    mean = sums / max(n, 1)
    values, axes = np.zeros(0), np.zeros((0, 0))
    if n:
        products = _sum_over(fit, lambda x: ((x - mean).T @ (x - mean)).ravel(), "double")
        covariance = products.reshape(len(mean), -1) / n
        values, axes = leading_eigenpairs((covariance + covariance.T) / 2, components)
    if not len(values):
        return rows.select(F.col("id").alias(id_col)).limit(0).selectExpr(
            f"`{id_col}`", "0 AS component", "0L AS n", "CAST(0 AS DECIMAL(38,0)) AS deviation", "0D AS whitened",
            "0D AS explained", "0D AS identity_error")
    scaled = axes / np.sqrt(values)

    def covered(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ scaled
        return (white.T @ white).ravel()

    error = float(np.abs(_sum_over(fit, covered, "double").reshape(len(values), -1) / n - np.eye(len(values))).max())
    shares = values / np.trace(covariance)

    @F.pandas_udf("array<double>")
    def whitened(x: pd.Series) -> pd.Series:
        return pd.Series(list((np.stack(x.to_list()) - mean) @ scaled)) if len(x) else pd.Series([], dtype=object)

    gaps = F.zip_with("x", F.lit([int(s) for s in sums]), lambda c, s: (c * n - s).cast("decimal(19,0)"))
    deviation = F.aggregate(gaps, F.lit(0).cast("decimal(38,0)"),
                            lambda total, gap: (total + gap * gap).cast("decimal(38,0)"))
    placed = rows.select("id", deviation.alias("deviation"), F.posexplode(whitened("x")).alias("pos", "whitened"))
    return placed.select(
        F.col("id").alias(id_col), (F.col("pos") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
        "whitened", F.element_at(F.lit([float(s) for s in shares]), F.col("pos") + 1).alias("explained"),
        F.lit(error).alias("identity_error"))
