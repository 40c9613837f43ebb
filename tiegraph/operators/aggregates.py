"""Aggregations over events: scores per actor, pair and period, exact medians, spans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_histogram(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """(keys, value, _c): how many rows of each key carry each value, nulls included.

    A partial aggregate: a key holding a third of all rows is cut down to its distinct
    values in every map task, before the shuffle.
    """
    return df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))


def median_from_histogram(hist: DataFrame, keys: Sequence[str], value: str, out: str = "median") -> DataFrame:
    """Exact median per key of a value histogram (mean of the two middle values if even),
    found on running counts over the key's distinct non-null values."""
    keys = list(keys)
    counts = hist.where(F.col(value).isNotNull())
    running = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.withColumns({"_cum": F.sum("_c").over(running),
                                 "_n": F.sum("_c").over(Window.partitionBy(*keys))})
    lo_rank = F.floor((F.col("_n") + 1) / 2)
    hi_rank = F.floor(F.col("_n") / 2) + 1
    prev = F.col("_cum") - F.col("_c")

    def at(rank: Column) -> Column:
        return F.min(F.when((prev < rank) & (rank <= F.col("_cum")), F.col(value)))

    return ranked.groupBy(*keys).agg(((at(lo_rank) + at(hi_rank)) / 2).alias(out))


def exact_median(df: DataFrame, keys: Sequence[str], value: str, out: str = "median") -> DataFrame:
    """Exact median of the non-null values per key (mean of the two middle values if even).

    Values are first counted per (key, value) with a partial aggregate, so a key holding a
    third of all rows is reduced to its distinct values before anything is sorted; the
    middle ranks are then found on the running counts.
    """
    hist = value_histogram(df.where(F.col(value).isNotNull()), keys, value)
    return median_from_histogram(hist, keys, value, out)


def score_summary(df: DataFrame, key: str, score: str = "goldstein", material: float = -5.0,
                  factor: float = 3.0) -> DataFrame:
    """Per key: mean, exact median, minimum and maximum score, the material-weighted mean
    (scores strictly below ``material`` multiplied by ``factor``), and the counts of
    material (< material) and verbal (between material and 0, both exclusive) hostile events.

    Everything comes from one (key, score) histogram, so the events are aggregated once.
    """
    hist = value_histogram(df, [key], score)
    s, c = F.col(score), F.col("_c")
    scored = F.when(s.isNotNull(), c)
    weighted = F.when(s < material, s * factor).otherwise(s)
    stats = hist.groupBy(key).agg(
        (F.sum(s * c) / F.sum(scored)).alias("mean_gold"),
        F.min(s).alias("min_gold"),
        F.max(s).alias("max_gold"),
        (F.sum(weighted * c) / F.sum(scored)).alias("weighted_mean"),
        F.coalesce(F.sum(F.when(s < material, c)), F.lit(0)).cast("long").alias("n_material"),
        F.coalesce(F.sum(F.when((s > material) & (s < 0), c)), F.lit(0)).cast("long").alias("n_verbal"),
    )
    med = median_from_histogram(hist, [key], score, "median_gold")
    return stats.join(med, key, "left")


def directed_score(target_cow: str, target_agent: str | None, home_cow: int, agent: str | None = "GOV",
                   score: str = "goldstein") -> Column:
    """The score of events aimed at the home country (and, if given, at its agent), else null."""
    cond = F.col(target_cow) == home_cow
    if agent is not None and target_agent is not None:
        cond = cond & (F.col(target_agent) == agent)
    return F.when(cond, F.col(score))


def mean_by(df: DataFrame, keys: Sequence[str], score: str, out: str, count: str | None = "n_events") -> DataFrame:
    """Mean of the non-null scores per key (null if none), with the row count."""
    aggs = [F.avg(score).alias(out)]
    if count:
        aggs.append(F.count(F.lit(1)).alias(count))
    return df.groupBy(*keys).agg(*aggs)


def undirected_pair(df: DataFrame, left: str = "alt_src", right: str = "alt_tgt") -> DataFrame:
    """Add actor1 / actor2: the pair in binary string order, so both directions pool."""
    return df.withColumns({"actor1": F.least(left, right), "actor2": F.greatest(left, right)})


def keep_by_sign(df: DataFrame, col: str, sign: int) -> DataFrame:
    """Keep rows whose aggregate is strictly positive (sign > 0) or negative (sign < 0)."""
    return df.where(F.col(col) > 0) if sign > 0 else df.where(F.col(col) < 0)
