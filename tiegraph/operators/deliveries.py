"""Deliveries of the feed: the current row per event id, delivery statistics and validation.

A feed re-delivers events (exact repeats) and corrects them (same id, later load time,
revised code and score). The current delivery of an id is the row with the latest
``loaded_at``; rows loaded at the same instant are ordered by all columns in table order,
a non-null value ranking above a null one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiegraph.functions import parse_date, parse_score


def delivery_order(columns: list[str], order: str = "loaded_at") -> list[Column]:
    """Sort expressions that put the current delivery of an id first."""
    return [F.col(order).desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in columns]


def current_deliveries(raw: DataFrame, key: str = "event_id", order: str = "loaded_at",
                       columns: Sequence[str] | None = None) -> DataFrame:
    """One row per event id: its current delivery.

    With ``columns`` the result holds at least those. Columns that come after all of them in table order
    only decide between deliveries that agree in them, so they are left out before the shuffle.

    It is the row with none before it. A filter on a rank would make Spark sort every file's whole rows
    before the shuffle too, to drop the few repeated deliveries early, and spill where files are large.
    """
    if columns is not None:
        last = max((raw.columns.index(c) for c in columns if c not in (key, order)), default=-1)
        raw = raw.select([c for i, c in enumerate(raw.columns) if i <= last or c in (key, order)])
    w = Window.partitionBy(key).orderBy(*delivery_order(raw.columns, order))
    return raw.withColumn("_before", F.lag(F.lit(1)).over(w)).where(F.col("_before").isNull()).drop("_before")


# Reasons, in the order the checks run.
REASONS = ("bad_date", "bad_code", "bad_score", "missing_actor")


def failed_check(raw: DataFrame) -> Column:
    """The first failed validation check of a feed row, or null for a valid row."""
    code = F.trim(F.col("cameo_code"))
    root = F.substring(code, 1, 2)
    score = parse_score("intensity")

    def blank(c: str) -> Column:
        return F.col(c).isNull() | (F.trim(F.col(c)) == "")

    good_code = code.rlike("^[0-9]{2,4}$") & root.between("01", "20")
    good_score = score.isNotNull() & score.between(-10, 10) & ~F.isnan(score)
    return (F.when(parse_date("event_date").isNull(), F.lit("bad_date"))
            .when(~F.coalesce(good_code, F.lit(False)), F.lit("bad_code"))
            .when(~good_score, F.lit("bad_score"))
            .when(blank("source_name") | blank("target_name"), F.lit("missing_actor")))
