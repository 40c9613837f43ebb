"""Monthly score summaries that merge: quantile sketches kept per key and month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sketch size: the larger, the smaller the error. At 1,600 ranks are off by less than 0.2 %.
SKETCH_SIZE = 1600


def score_sketches(events: DataFrame, keys: Sequence[str], score: str, month: str = "ym") -> DataFrame:
    """One row per key and month with a score: ``sketch``, a KLL quantile sketch of the scores.

    Sketches are built in every task before anything is shuffled, so a key that is in very many
    events costs no more than others. They merge: late events of a month need only their own sketch,
    merged into the one that is kept.
    """
    return events.where(F.col(score).isNotNull()).groupBy(*keys, month).agg(
        F.kll_sketch_agg_double(score, SKETCH_SIZE).alias("sketch"))


def moving_median(sketches: DataFrame, keys: Sequence[str], months: int, month: str = "ym") -> DataFrame:
    """Median of the scores of each month and the ``months`` - 1 before it, for every month with a
    sketch: ``n_scores`` (exact) and ``approx_median``. Only sketches are read, never events."""
    ages = F.explode(F.sequence(F.lit(0), F.lit(months - 1)))
    reach = sketches.select(*keys, F.col(month), "sketch", ages.alias("_age")).withColumn(
        month, F.add_months(month, F.col("_age"))).drop("_age")
    wanted = sketches.select(*keys, month)
    merged = reach.join(wanted, [*keys, month], "left_semi").groupBy(*keys, month).agg(
        F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("_all"))
    return merged.select(*keys, month, F.kll_sketch_get_n_double("_all").alias("n_scores"),
                         F.kll_sketch_get_quantile_double("_all", F.lit(0.5)).alias("approx_median"))
