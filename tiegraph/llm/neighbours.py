"""Nearest vectors by inner product, abandoning most candidates after a few dimensions.

Vectors are filed in lists around centroids, and a query probes the lists nearest to it. Within
a list, vectors are rotated at random and read in blocks of columns. The distance over the first
d rotated columns estimates the whole one, so a candidate is dropped as soon as a test finds it
unlikely to beat the query's nearest so far. How many lists to probe is measured, not assumed:
it is the fewest that reach the wanted recall on the sample the index is fitted on.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiegraph.session import staged

SAMPLE = 20_000          # vectors the centroids are fitted on, about
PROBING_QUERIES = 200    # of these, how many measure the recall
RECALL = 0.97
LIST_SIZE = 1_000        # vectors per list aimed at, up to the largest number of lists
MAX_LISTS = 4_096
CELL = 4_096             # vectors compared in one task at a time
QUERY_BLOCK = 1 << 16
COLUMNS = 16             # dimensions read between two tests
CAUTION = 2.1            # standard errors by which an estimate must exceed the distance to beat
SPARE = 5                # candidates kept beyond the wanted ones, so that estimates have a wider limit
ROUNDING = 1e-5          # largest error of a squared distance, as a share of both squared lengths
PAIRS = 1 << 16          # inner products computed at once


@dataclass(frozen=True)
class Index:
    """Centroids, the number to probe, the longest vector's length and the rotation."""
    centroids: np.ndarray
    probes: int
    longest: float
    rotation: np.ndarray

    def lifted(self, vectors: np.ndarray, query: bool) -> np.ndarray:
        """Vectors with one more dimension, in which the largest inner product is the smallest distance."""
        missing = np.zeros(len(vectors)) if query else np.sqrt(
            np.maximum(self.longest ** 2 - (vectors ** 2).sum(axis=1), 0))
        return np.column_stack([vectors, missing])

    def order(self, lifted: np.ndarray) -> np.ndarray:
        """Lists from the nearest to the farthest centroid."""
        return np.argsort((self.centroids ** 2).sum(axis=1) - 2 * lifted @ self.centroids.T, axis=1, kind="stable")


def fit_index(sample: np.ndarray, count: int, longest: float, k: int, recall: float = RECALL) -> Index:
    """K-means centroids of the sample and the number of lists a query must probe."""
    rng = np.random.default_rng(0)
    rotation = np.linalg.qr(rng.standard_normal((sample.shape[1] + 1,) * 2))[0]
    lists = int(np.clip(count // LIST_SIZE, 1, min(MAX_LISTS, len(sample))))
    index = Index(np.zeros((lists, sample.shape[1] + 1)), lists, longest, rotation)
    points = index.lifted(sample, query=False)
    centroids = points[rng.choice(len(points), lists, replace=False)]
    for _ in range(10):
        home = Index(centroids, lists, longest, rotation).order(points)[:, 0]
        sizes = np.bincount(home, minlength=lists)
        sums = np.zeros_like(centroids)
        np.add.at(sums, home, points)
        centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids)
    index = Index(centroids, lists, longest, rotation)
    home = index.order(points)[:, 0]
    queries = sample[rng.choice(len(sample), min(PROBING_QUERIES, len(sample)), replace=False)]
    nearest = np.argsort(-queries @ sample.T, axis=1)[:, :k + 1]
    rank = np.argsort(index.order(index.lifted(queries, query=True)), axis=1)   # of each list, for each query
    needed = np.sort(np.take_along_axis(rank, home[nearest], axis=1).ravel())
    probes = int(needed[min(int(np.ceil(recall * len(needed))), len(needed) - 1)]) + 1
    return Index(centroids, probes, longest, rotation)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id",
                    vector_col: str = "embedding", recall: float = RECALL) -> DataFrame:
    """The ``k`` vectors with the largest inner product with each query, other than its own row.

    Returns ``query_id``, ``rank`` from 1, the neighbour's id and ``score``, the inner product of
    the vectors as given, in double precision. Ties go to the smaller id, and where there are
    fewer other vectors, all of them are returned. The expected recall is ``recall``. Vectors
    that are null, empty, zero, hold a null or non-finite component or have another length than
    most take no part, neither as queries nor as neighbours; nor do rows with a null id. Repeated
    rows count once. Of equal vectors only the k + 1 with the smallest ids are searched, as no
    other can be among the nearest, and equal queries are searched together.
    """
    id_type = vectors.schema[id_col].dataType.simpleString()
    base, asked = (_usable(t.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")))
                   for t in (vectors, queries))
    common = base.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], f"query_id {id_type}, rank int, {id_col} {id_type}, score double")
    base, asked = (t.where(F.size("vector") == common["size"]) for t in (base, asked))
    copies = Window.partitionBy("vector").orderBy("id")
    kept = base.withColumn("copy", F.dense_rank().over(copies)).where(F.col("copy") <= k + 1).drop("copy")

    count, longest = base.agg(F.count("*"), F.max(F.sqrt(F.aggregate(
        "vector", F.lit(0.0), lambda total, x: total + x * x)))).first()
    share = min(1.0, SAMPLE / count)
    sample = base.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) <= int(share * (1 << 20))).select("vector").toPandas()
    drawn = np.stack(sample["vector"]) if len(sample) else np.array([base.first()["vector"]])
    index = fit_index(drawn, count, longest, k, recall)

    filed = staged(_file(kept, index, id_type), "filed_vectors")
    sizes = np.zeros(len(index.centroids), int)
    for row in filed.groupBy("list").count().collect():        # one row per list
        sizes[row["list"]] = row["count"]
    first = (np.cumsum(sizes) - sizes) // CELL                  # small lists share a cell, large ones span several
    spans = np.maximum(np.ceil(sizes / CELL), 1).astype(int)
    groups = asked.groupBy("vector").agg(F.min("id").alias("leader"))
    distinct = staged(asked.join(groups, "vector"), "query_vectors")
    leaders = distinct.where("id = leader").select("id", "vector").dropDuplicates(["id"])
    query_blocks = leaders.count() // QUERY_BLOCK + 1

    spot = F.xxhash64("id")
    cells = filed.withColumn("cell", F.element_at(F.lit(first.tolist()), F.col("list") + 1) + F.pmod(
        spot, F.element_at(F.lit(spans.tolist()), F.col("list") + 1))).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    probing = _probe(leaders, index, first, spans, sizes, k, id_type).withColumn("part", F.pmod(spot, F.lit(query_blocks)).cast("int"))
    found = probing.groupBy("cell", "part").cogroup(cells.groupBy("cell", "part")).applyInPandas(
        lambda q, x: _search_cell(q, x, index, k + 1), f"leader {id_type}, neighbour {id_type}, score double")
    best = Window.partitionBy("leader").orderBy(F.desc("score"), "neighbour")
    top = found.distinct().withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    own = Window.partitionBy("query_id").orderBy(F.desc("score"), "neighbour")
    return distinct.select(F.col("id").alias("query_id"), "leader").distinct().join(top, "leader").where(
        "query_id <> neighbour").withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("neighbour").alias(id_col), "score")


def _usable(table: DataFrame) -> DataFrame:
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return table.where(F.col("id").isNotNull() & ~bad & F.exists("vector", lambda x: x != 0))


def _file(vectors: DataFrame, index: Index, id_type: str) -> DataFrame:
    """Every vector with the list of its nearest centroid."""
    def file(batches):
        for batch in batches:
            if len(batch):
                home = index.order(index.lifted(np.stack(batch["vector"]), query=False))[:, 0]
                yield batch.assign(list=home.astype(np.int32))
    return vectors.mapInPandas(file, f"id {id_type}, vector array<double>, list int")


def _probe(queries: DataFrame, index: Index, first: np.ndarray, spans: np.ndarray, sizes: np.ndarray, k: int,
           id_type: str) -> DataFrame:
    """Every query once for each cell that holds lists it probes, with those lists.

    Where the nearest lists hold too few vectors, further ones are probed."""
    def probe(batches):
        for batch in batches:
            rows = []
            for at, order in enumerate(index.order(index.lifted(np.stack(batch["vector"]), query=True)) if len(batch) else []):
                enough = int(np.searchsorted(np.cumsum(sizes[order]), k + 1)) + 1
                cells: dict[int, list[int]] = {}
                for one in order[:max(index.probes, enough)]:
                    for cell in range(first[one], first[one] + spans[one]):
                        cells.setdefault(int(cell), []).append(int(one))
                rows += [(batch["id"].iloc[at], batch["vector"].iloc[at], cell, lists) for cell, lists in cells.items()]
            yield pd.DataFrame(rows, columns=["id", "vector", "cell", "lists"])
    return queries.mapInPandas(probe, f"id {id_type}, vector array<double>, cell bigint, lists array<int>")


def _search_cell(queries: pd.DataFrame, cell: pd.DataFrame, index: Index, k: int) -> pd.DataFrame:
    """The nearest ``k`` and a few spare candidates of every query among one cell's probed lists.

    Distances in the rotated space only rule candidates out, by more than their rounding error, which
    grows with the longest vector. The others are ranked by the inner product in double precision."""
    if queries.empty or cell.empty:
        return pd.DataFrame({"leader": queries["id"][:0], "neighbour": cell["id"][:0], "score": []})
    cell = cell.sort_values("id", ignore_index=True)
    asked, given = np.stack(queries["vector"]), np.stack(cell["vector"])
    turned = (index.lifted(asked, query=True) @ index.rotation).astype(np.float32)
    stored = (index.lifted(given, query=False) @ index.rotation).astype(np.float32)
    lengths = (asked ** 2).sum(axis=1) + index.longest ** 2
    slack = (ROUNDING * lengths).astype(np.float32)
    listed = cell["list"].to_numpy()
    probed = np.zeros((len(queries), len(index.centroids)), bool)
    for row, lists in enumerate(queries["lists"]):
        probed[row, lists] = True
    pairs = []
    for start in range(0, len(queries), 256):
        rows = np.arange(start, min(start + 256, len(queries)))
        best = (np.empty(0, int), np.empty(0, int), np.empty(0))
        limit = np.full(len(rows), np.inf, np.float32)
        for one in np.unique(listed):
            asking = np.flatnonzero(probed[rows, one])
            members = np.flatnonzero(listed == one)
            if len(asking):
                who, what = scan_list(turned[rows[asking]], stored[members], limit[asking], slack[rows[asking]], k + SPARE)
                who, what = asking[who], members[what]
                new = who, what, -_products(asked[rows], given, who, what)
                best = _closest(*(np.concatenate(x) for x in zip(best, new)), k + SPARE)
                full = np.flatnonzero(np.bincount(best[0], minlength=len(rows)) == k + SPARE)
                ends = np.searchsorted(best[0], full, "right") - 1
                limit[full] = lengths[rows[full]] + 2 * best[2][ends] + slack[rows[full]]
        pairs.append((rows[best[0]], best[1], -best[2]))
    who, what, score = (np.concatenate(x) for x in zip(*pairs))
    return pd.DataFrame({"leader": queries["id"].to_numpy()[who], "neighbour": cell["id"].to_numpy()[what],
                         "score": score})


def _products(queries: np.ndarray, members: np.ndarray, who: np.ndarray, what: np.ndarray) -> np.ndarray:
    """The inner product of every pair."""
    return np.concatenate([np.empty(0)] + [np.einsum("ij,ij->i", queries[who[at:at + PAIRS]], members[what[at:at + PAIRS]])
                                           for at in range(0, len(who), PAIRS)])


def scan_list(queries: np.ndarray, members: np.ndarray, limit: np.ndarray, slack: np.ndarray, k: int) -> tuple:
    """Pairs (query, member) that may be among the ``k`` nearest.

    ``limit`` holds the squared distance each query has to beat, and ``slack`` the rounding error
    of its distances. After every block of columns, a pair is dropped if its distance so far,
    scaled up to all columns, exceeds the limit by more than the estimate's error allows."""
    width = queries.shape[1]
    q, x = queries[:, :COLUMNS], members[:, :COLUMNS]
    partial = np.maximum((q ** 2).sum(1)[:, None] + (x ** 2).sum(1) - 2 * q @ x.T, 0)
    if len(members) > k:
        # The whole distances of those that start out nearest give a first bound.
        ahead = np.argpartition(partial, k, axis=1)[:, :k]
        whole = ((members[ahead] - queries[:, None]) ** 2).sum(axis=2).max(axis=1)
        limit = np.minimum(limit, whole + slack)
    seen = min(COLUMNS, width)
    who, what = np.nonzero(partial <= _bound(limit, seen, width)[:, None])
    far = partial[who, what]
    while seen < width:
        block = slice(seen, min(seen + COLUMNS, width))
        far = far + ((queries[who, block] - members[what, block]) ** 2).sum(axis=1)
        seen = block.stop
        near = far <= _bound(limit, seen, width)[who]
        who, what, far = who[near], what[near], far[near]
    return who, what


def _bound(limit: np.ndarray, seen: int, width: int) -> np.ndarray:
    """The largest partial distance over ``seen`` columns that may still end within ``limit``."""
    slack = (1 + CAUTION / np.sqrt(seen)) ** 2 if seen < width else 1 + 1e-5
    return limit * np.float32(seen / width * slack)


def _closest(who: np.ndarray, what: np.ndarray, far: np.ndarray, k: int) -> tuple:
    """The ``k`` pairs of each query with the smallest ``far``, sorted by both; ties to the earlier member."""
    order = np.lexsort((what, far, who))
    who, what, far = who[order], what[order], far[order]
    place = np.arange(len(who)) - np.searchsorted(who, who)
    return who[place < k], what[place < k], far[place < k]
