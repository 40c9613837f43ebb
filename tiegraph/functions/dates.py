"""Calendar helpers: lenient year-month-day parsing and whole-month arithmetic."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(text: Column | str, pattern: str = "yyyy-M-d") -> Column:
    """Year-month-day text to a date; unpadded month and day are allowed, anything else is null."""
    return F.try_to_date(_col(text), pattern)


def month_start(day: Column | str) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(day), "month")


def elapsed_months(end: Column | str, start: Column | str) -> Column:
    """12 x year difference + month difference; the day of month is ignored."""
    end, start = _col(end), _col(start)
    return (F.year(end) - F.year(start)) * 12 + (F.month(end) - F.month(start))


def month_index(day: Column | str, origin_year: int = 1995) -> Column:
    """Month number on the network time axis: January of ``origin_year`` is 1."""
    day = _col(day)
    return (F.year(day) - origin_year) * 12 + F.month(day)


def period_number(day: Column | str, breaks: Sequence[dt.date | str]) -> Column:
    """Number of period starts on or before the date (0 before the first start).

    Periods are half-open, so a date equal to a start belongs to the period it opens.
    """
    starts = F.array(*[F.lit(b if isinstance(b, dt.date) else dt.date.fromisoformat(b)) for b in breaks])
    day = _col(day)
    return F.when(day.isNotNull(), F.size(F.filter(starts, lambda b: b <= day)))
