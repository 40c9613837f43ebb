"""Connected components of a link table, for graphs larger than any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiegraph.session import staged


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """One row per linked node: ``node`` and ``component``, the smallest node it can reach.

    Alternates two steps until the links stop changing: every node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows. Each step shortens the
    paths, so a component of n nodes takes about log n rounds, and the number of links never
    grows. Minima are partial aggregates, and a node holding many links is joined like any
    skewed key, so no neighbourhood is gathered into one row. Self-links, repeated links and
    links with a null end add nothing; an empty table gives an empty result.
    """
    ends = links.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a <> b")
    stars = staged(ends.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct(),
                   "component_links")
    before = None
    while (now := _signature(stars)) != before:
        before = now
        stars = staged(_link_smaller(_link_larger(stars)), "component_links")
    members = stars.select("node", F.col("low").alias("component"))
    roots = stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return members.unionByName(roots)


def _signature(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first())


def _link_larger(stars: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = stars.unionByName(stars.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = both.groupBy("node").agg(F.min("low").alias("least"))
    return both.join(least, "node").where(F.col("low") > F.col("node")).select(
        F.col("low").alias("node"), F.least("least", "node").alias("low"))


def _link_smaller(stars: DataFrame) -> DataFrame:
    """Link every smaller neighbour of a node, and the node, to the smallest of them."""
    least = stars.groupBy("node").agg(F.min("low").alias("least"))
    moved = stars.join(least, "node").where(F.col("low") > F.col("least")).select(
        F.col("low").alias("node"), F.col("least").alias("low"))
    return moved.unionByName(least.select("node", F.col("least").alias("low"))).distinct()
