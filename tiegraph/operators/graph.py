"""Temporal networks held as spell tables: nodes and undirected edges with active month ranges.

A node or edge is active in a month window [lo, hi) when one of its spells has
onset < hi and last >= lo; an edge also needs both of its ends active.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def active_in_window(spells: DataFrame, keys: Sequence[str], lo: int, hi: int) -> DataFrame:
    """Distinct keys with a spell overlapping [lo, hi)."""
    return spells.where((F.col("onset") < hi) & (F.col("last") >= lo)).select(*keys).distinct()


def window_subgraph(node_spells: DataFrame, edge_spells: DataFrame, lo: int, hi: int,
                    node: str = "alt_src", ends: tuple[str, str] = ("actor1", "actor2")) -> DataFrame:
    """Active nodes (kind 'node') and active edges between active nodes (kind 'edge')."""
    nodes = active_in_window(node_spells, [node], lo, hi)
    edges = active_in_window(edge_spells, list(ends), lo, hi)
    for end in ends:
        edges = edges.join(nodes.withColumnRenamed(node, end), end, "left_semi")
    return (nodes.select(F.lit("node").alias("kind"), F.col(node).alias("actor1"),
                         F.lit(None).cast("string").alias("actor2"))
            .unionByName(edges.select(F.lit("edge").alias("kind"), F.col(ends[0]).alias("actor1"),
                                      F.col(ends[1]).alias("actor2"))))


def merged_runs(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Runs [onset, last] of each key, joined where they overlap or follow without a gap."""
    order = Window.partitionBy(*keys).orderBy("onset", "last")
    before = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    marked = runs.withColumn("_new", F.when(F.col("onset") <= before + 1, 0).otherwise(1)).withColumn(
        "_run", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return marked.groupBy(*keys, "_run").agg(F.min("onset").alias("onset"), F.max("last").alias("last")).drop("_run")


def runs_within(runs: DataFrame, bounds: DataFrame, key: str, bound_key: str) -> DataFrame:
    """The parts of ``runs`` that lie in a run of ``bounds`` with the same key; a run may be cut into several."""
    inside = bounds.select(F.col(bound_key).alias(key), F.col("onset").alias("_from"), F.col("last").alias("_to"))
    met = runs.join(inside, key).where("onset <= _to AND _from <= last")
    return met.withColumns({"onset": F.greatest("onset", "_from"), "last": F.least("last", "_to")}).drop("_from", "_to")


def temporal_edges(node_spells: DataFrame, edge_spells: DataFrame, node: str = "alt_src",
                   ends: tuple[str, str] = ("actor1", "actor2")) -> DataFrame:
    """Edge spells cut to the months in which both ends are active, as runs of consecutive months."""
    runs = edge_spells.select(*ends, "onset", "last")
    for end in ends:
        runs = runs_within(runs, node_spells, end, node)
    return merged_runs(runs, ends)


def slice_runs(spells: DataFrame, keys: Sequence[str], start: int, width: int, n_slices: int) -> DataFrame:
    """Runs of consecutive slices [start + s*width, start + (s+1)*width) that the key's spells touch."""
    first = F.greatest(F.floor((F.col("onset") - start) / width), F.lit(0)).cast("int")
    final = F.least(F.floor((F.col("last") - start) / width), F.lit(n_slices - 1)).cast("int")
    touched = spells.select(*keys, first.alias("onset"), final.alias("last")).where("onset <= last")
    return merged_runs(touched, keys)


def network_runs(node_spells: DataFrame, edge_spells: DataFrame, start: int, end: int, width: int,
                 node: str = "alt_src", ends: tuple[str, str] = ("actor1", "actor2")) -> DataFrame:
    """From which slice to which each node and each edge belongs to the network.

    Columns ``kind`` ('node' or 'edge'), ``actor1``, ``actor2`` (null for nodes), ``onset`` and ``last``.
    An edge is there only while both of its ends are."""
    n_slices = (end - start) // width
    nodes = slice_runs(node_spells, [node], start, width, n_slices)
    edges = temporal_edges(nodes, slice_runs(edge_spells, ends, start, width, n_slices), node, ends)
    return nodes.select(F.lit("node").alias("kind"), F.col(node).alias("actor1"), F.lit(None).cast("string").alias("actor2"),
                        "onset", "last").unionByName(
        edges.select(F.lit("edge").alias("kind"), F.col(ends[0]).alias("actor1"), F.col(ends[1]).alias("actor2"), "onset", "last"))


def snapshots(runs: DataFrame) -> DataFrame:
    """Every slice of the network in full, with what enters in it and what leaves after it."""
    return runs.withColumn("slice", F.explode(F.sequence("onset", "last"))).select(
        "slice", "kind", "actor1", "actor2", (F.col("slice") == F.col("onset")).alias("enters"),
        (F.col("slice") == F.col("last")).alias("leaves"))


def density_series(spark: SparkSession, node_spells: DataFrame, edge_spells: DataFrame,
                   start: int = 0, end: int = 237, width: int = 5, node: str = "alt_src",
                   ends: tuple[str, str] = ("actor1", "actor2")) -> DataFrame:
    """Per whole slice of ``width`` months from ``start`` to ``end``: active nodes, active edges
    (both ends active) and density edges / (n (n - 1) / 2), null below two nodes.

    Each run adds one where it begins and takes one away after its end; sums along the slices give
    the sizes, so nothing is listed slice by slice."""
    n_slices = (end - start) // width
    runs = network_runs(node_spells, edge_spells, start, end, width, node, ends)
    steps = runs.select("kind", F.inline(F.array(F.struct(F.col("onset").alias("slice"), F.lit(1).alias("step")),
                                                 F.struct((F.col("last") + 1).alias("slice"), F.lit(-1).alias("step")))))
    changes = steps.groupBy("slice").agg(*[F.sum(F.when(F.col("kind") == kind, F.col("step")).otherwise(0)).alias(kind)
                                           for kind in ("node", "edge")])
    axis = spark.range(n_slices).select(F.col("id").cast("int").alias("slice"))
    along = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, 0)      # one row per slice
    out = axis.join(F.broadcast(changes), "slice", "left").select(
        "slice", *[F.coalesce(F.sum(kind).over(along), F.lit(0)).alias(f"n_{kind}s") for kind in ("node", "edge")])
    pairs = F.col("n_nodes") * (F.col("n_nodes") - 1) / 2
    return out.select(
        "slice", (F.col("slice") * width + start).cast("int").alias("lo"),
        (F.col("slice") * width + start + width).cast("int").alias("hi"),
        F.col("n_nodes").cast("long").alias("n_nodes"), F.col("n_edges").cast("long").alias("n_edges"),
        F.when(F.col("n_nodes") >= 2, F.col("n_edges") / pairs).cast("double").alias("density"))
