"""Duplicate reports: several reports of one event differ only in id and publisher."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiegraph.functions import UNATTRIBUTED


def keep_first(df: DataFrame, keys: Sequence[str], order: str = "event_id") -> DataFrame:
    """Keep the row with the smallest ``order`` per key; null keys compare as equal.

    A window top-1 (``WindowGroupLimit``): its partial step already keeps one row per key
    and map task, so a hot key is cut down before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order).asc_nulls_last())
    return df.withColumn("_first", F.row_number().over(w)).where(F.col("_first") == 1).drop("_first")


def keep_first_attributed(df: DataFrame, keys: Sequence[str], order: str = "event_id",
                          labels: Sequence[str] = ("alt_src", "alt_tgt")) -> DataFrame:
    """As ``keep_first``, but every row with an 'Unattributed' end is kept as it is.

    Unnamed reports cannot be told apart, so they are not duplicates of each other; they
    also skip the dedupe shuffle, where they would form the hottest keys.
    """
    unnamed = F.lit(False)
    for c in labels:
        unnamed = unnamed | F.coalesce(F.col(c) == UNATTRIBUTED, F.lit(False))
    named_part = keep_first(df.where(~unnamed), keys, order)
    return named_part.unionByName(df.where(unnamed))
