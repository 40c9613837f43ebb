"""Dated group memberships of people, and the interval join of events to them.

An event names a person at each end; the person's groups on the event day are the
memberships whose inclusive date range holds the day. Memberships overlap, so a person
can be in several groups at once, listed in dictionary order with repeats kept. The memberships
are turned into periods with a fixed list of groups once; events then look up their day's period.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OPEN_START = dt.date(1995, 1, 1)
OPEN_END = dt.date(2014, 12, 31)
BEGINNING = "beginning of time"
END = "end of time"


def prepare_memberships(actors: DataFrame, open_start: dt.date = OPEN_START,
                        open_end: dt.date = OPEN_END, actor_type: str = "Individual") -> DataFrame:
    """Individuals' memberships with parsed bounds, numbered per person by line order.

    Open bounds become ``open_start`` / ``open_end``; other text parses as YYYY-MM-DD and
    an invalid bound is null (it never matches). Group rows and aliases are dropped.
    """
    people = actors.where(F.col("actor_type") == actor_type)
    start = F.when(F.col("start_date") == BEGINNING, F.lit(open_start)).otherwise(
        F.try_to_date("start_date", "yyyy-MM-dd"))
    end = F.when(F.col("end_date") == END, F.lit(open_end)).otherwise(F.try_to_date("end_date", "yyyy-MM-dd"))
    num = F.row_number().over(Window.partitionBy("actor").orderBy("line_no")).cast("int")
    return people.select(
        "actor", num.alias("num"), F.col("line_no").cast("long").alias("line_no"), "location",
        "affiliation", start.alias("start_date"), end.alias("end_date"))


def group_periods(memberships: DataFrame) -> DataFrame:
    """Each person's memberships as periods in which the list of groups stays the same.

    Returns ``actor``, ``from_date``, ``to_date`` (both included) and ``groups``, in line order with
    repeats kept; days without a group are in no period. A sweep over the days on which a
    membership starts or has just ended gives the stretches, and each membership is listed in those
    it covers: joined by person and year, so that many memberships of one person in different years
    never meet. Memberships with a null bound, or that end before they start, hold on no day.
    """
    held = memberships.where("start_date <= end_date")
    edges = held.select("actor", F.explode(F.array("start_date", F.date_add("end_date", 1))).alias("from_date")).distinct()
    following = F.lead("from_date").over(Window.partitionBy("actor").orderBy("from_date"))
    stretches = edges.withColumn("to_date", F.date_sub(following, 1)).where(F.col("to_date").isNotNull()).withColumn(
        "_year", F.year("from_date"))
    yearly = held.select("actor", "line_no", "affiliation", "start_date", "end_date",
                         F.explode(F.sequence(F.year("start_date"), F.year("end_date"))).alias("_year"))
    covered = stretches.join(yearly, ["actor", "_year"]).where("start_date <= from_date AND from_date <= end_date")
    lists = covered.groupBy("actor", "from_date", "to_date").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "affiliation"))).alias("_held"))
    lists = lists.select("actor", "from_date", "to_date", F.col("_held.affiliation").alias("groups"))
    by_day = Window.partitionBy("actor").orderBy("from_date")
    goes_on = (F.lag("to_date").over(by_day) == F.date_sub("from_date", 1)) & F.lag("groups").over(by_day).eqNullSafe(
        F.col("groups"))
    runs = lists.withColumn("_new", F.when(goes_on, 0).otherwise(1)).withColumn(
        "_run", F.sum("_new").over(by_day.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy("actor", "_run").agg(
        F.min("from_date").alias("from_date"), F.max("to_date").alias("to_date"), F.first("groups").alias("groups")).drop("_run")


def periods_by_year(periods: DataFrame) -> DataFrame:
    """The periods of ``group_periods`` as events look them up: one row for every year a period touches."""
    return periods.withColumn("year", F.explode(F.sequence(F.year("from_date"), F.year("to_date"))))


def groups_on_day(events: DataFrame, periods: DataFrame, name: str, day: str = "date",
                  out: str = "groups") -> DataFrame:
    """Add ``out``: the groups the person named in ``name`` belonged to on ``day`` (may be empty).

    ``periods`` comes from ``periods_by_year``. A day lies in at most one period of a person, so the
    join on name and year keeps the events as they are: one pass, without regrouping them. Spark
    broadcasts the periods where their measured size allows it and splits names that are in very
    many events otherwise.
    """
    held = periods.select(F.col("actor").alias("_actor"), F.col("year").alias("_year"), F.col("from_date").alias("_from"),
                          F.col("to_date").alias("_to"), F.col("groups").alias("_held"))
    match = ((events[name] == F.col("_actor")) & (F.year(events[day]) == F.col("_year"))
             & events[day].between(F.col("_from"), F.col("_to")))
    found = events.join(held, match, "left")
    return found.withColumn(out, F.coalesce("_held", F.array().cast("array<string>"))).drop(
        "_actor", "_year", "_from", "_to", "_held")


def explode_groups(events: DataFrame, groups: str, label: str, out: str = "label",
                   seq: str = "seq") -> DataFrame:
    """One row per group occurrence, the group replacing the label; no group keeps the label.

    The score and every other column are copied, not shared out. ``seq`` numbers an
    event's rows from 1 in membership order. A membership without an affiliation names no
    group and gives no row.
    """
    exploded = events.select("*", F.posexplode_outer(F.array_compact(groups)).alias("_pos", "_group"))
    return (exploded.withColumn(out, F.when(F.col("_pos").isNull(), F.col(label)).otherwise(F.col("_group")))
            .withColumn(seq, (F.coalesce(F.col("_pos"), F.lit(0)) + 1).cast("int"))
            .drop("_pos", "_group"))


def wide_memberships(memberships: DataFrame) -> DataFrame:
    """One row per person with group_N, start_N and end_N columns for every membership N.

    The number of columns follows the largest membership count found in the data.
    """
    top = memberships.agg(F.max("num")).first()[0] or 0
    nums = list(range(1, top + 1))
    wide = (memberships.groupBy("actor").pivot("num", nums)
            .agg(F.first("affiliation").alias("group"), F.first("start_date").alias("start"),
                 F.first("end_date").alias("end")))
    renames = {}
    for n in nums:
        for part in ("group", "start", "end"):
            renames[f"{n}_{part}"] = f"{part}_{n}"
    return wide.withColumnsRenamed(renames)
