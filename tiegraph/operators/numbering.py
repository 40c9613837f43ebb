"""Consecutive numbering without a single global sort partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiegraph.session import staged
from tiegraph.sources.merge import table_exists

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def sequence_number(df: DataFrame, order: Sequence[Column | str], out: str = "seq",
                    partitions: int | None = None) -> DataFrame:
    """Number rows 1..n by ``order`` (which must be unique), with no gaps.

    Rows are range-partitioned on the order (a hot value of the leading column is split
    across partitions by the later ones), sorted within each partition, and numbered by
    their position plus the row count of all earlier partitions. The partitioned rows are
    written once and read for both steps, since a second run may cut the ranges elsewhere.
    Only the per-partition counts - one row per partition - are gathered and broadcast.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
              .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = ranged.withColumns({
        "_part": F.shiftright(F.col("_mid"), _POSITION_BITS),
        "_pos": F.col("_mid").bitwiseAND((1 << _POSITION_BITS) - 1),
    })
    ranged = staged(ranged, "numbered_ranges")
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0)))
    numbered = ranged.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
    return numbered.withColumn(out, (F.col("_offset") + F.col("_pos") + 1).cast("long")).drop(
        "_mid", "_part", "_pos", "_offset")


def extend_numbers(spark: SparkSession, path: str, keys: DataFrame, key: str, order: Sequence[Column | str],
                   batch: int, out: str = "id") -> None:
    """Add the keys that the table at ``path`` lacks, with the next numbers in ``order`` (which must be
    unique) and the batch that brought them.

    Rows are only ever added: known keys keep their number, and a batch taken in again changes nothing.
    A table that does not exist yet starts with number 1."""
    highest = 0
    if table_exists(spark, path):
        known = spark.read.parquet(path)
        keys = keys.join(known, key, "left_anti")
        highest = known.agg(F.max(out)).first()[0] or 0
    sequence_number(keys, order, "_next").select(
        key, (F.col("_next") + highest).alias(out), F.lit(batch).alias("first_batch")).write.mode("append").parquet(path)
