"""Selecting the events and actors of one conflict."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiegraph.operators.aggregates import median_from_histogram, value_histogram


def scope_events(coded: DataFrame, home: str, home_cow: int,
                 foreign_agents: Sequence[str] = ("REB", "GOV", "OPP")) -> DataFrame:
    """Events in the home country by domestic non-government actors or by foreign actors
    with one of ``foreign_agents``."""
    domestic = (F.col("cow_src") == home_cow) & (F.col("agent_src") != "GOV")
    foreign = (F.col("cow_src") != home_cow) & F.col("agent_src").isin(list(foreign_agents))
    return coded.where((F.col("location_country") == home) & (domestic | foreign))


def material_actors(df: DataFrame, label: str, home_cow: int, threshold: float = 5.0,
                    score: str = "goldstein") -> DataFrame:
    """Per label: domestic, min and max score, and kept = domestic or a material action
    (a score below -threshold or above threshold)."""
    stats = df.groupBy(label).agg(
        F.bool_or(F.col("cow_src") == home_cow).alias("domestic"),
        F.min(score).alias("min_gold"), F.max(score).alias("max_gold"))
    kept = (F.col("domestic") | F.coalesce(F.col("min_gold") < -threshold, F.lit(False))
            | F.coalesce(F.col("max_gold") > threshold, F.lit(False)))
    return stats.withColumn("kept", kept)


def opposed_actors(df: DataFrame, label: str, home_cow: int, directed: str = "gov_score") -> DataFrame:
    """Per label: domestic, the exact median directed score and kept = domestic or median < 0.

    A foreign actor with no directed events has a null median and is not kept. Both come
    from one (label, domestic, score) histogram, so the events are aggregated once.
    """
    marked = df.withColumn("_dom", F.coalesce(F.col("cow_src") == home_cow, F.lit(False)))
    hist = value_histogram(marked, [label, "_dom"], directed)
    dom = hist.groupBy(label).agg(F.bool_or("_dom").alias("domestic"))
    med = median_from_histogram(hist, [label], directed, "med_gov")
    out = dom.join(med, label, "left")
    return out.withColumn("kept", F.col("domestic") | F.coalesce(F.col("med_gov") < 0, F.lit(False)))


def keep_member_targets(df: DataFrame, allow: Sequence[str] = (), src: str = "alt_src",
                        tgt: str = "alt_tgt") -> DataFrame:
    """Keep events whose target is also a source somewhere in the table, or allow-listed.

    One pass: dropping events does not trigger further drops. A semi join against the
    distinct sources, a table of actors rather than events.
    """
    spark = df.sparkSession
    members = df.where(F.col(src).isNotNull()).select(F.col(src).alias("_m")).distinct()
    if allow:
        members = members.unionByName(spark.createDataFrame([(a,) for a in allow], "_m string")).distinct()
    return df.join(members, df[tgt] == members["_m"], "left_semi")


def member_target_closure(df: DataFrame, allow: Sequence[str] = (), src: str = "alt_src",
                          tgt: str = "alt_tgt") -> tuple[DataFrame, int]:
    """Repeat the member-target filter until nothing changes.

    Whether an event survives depends only on its (source, target) labels, so the
    iteration runs on the distinct label pairs - a table of actor pairs, not events - and
    the events are semi-joined to the surviving pairs at the end. Each round is
    checkpointed to keep the lineage short. Returns the kept events and the number of
    rounds that removed something.
    """
    spark = df.sparkSession
    pairs = df.select(F.col(src).alias("_s"), F.col(tgt).alias("_t")).distinct().checkpoint()
    allowed = spark.createDataFrame([(a,) for a in allow], "_m string")
    size = pairs.count()
    rounds = 0
    while True:          # every round but the last removes at least one pair
        sources = pairs.where(F.col("_s").isNotNull()).select(F.col("_s").alias("_m"))
        members = sources.unionByName(allowed).distinct()
        kept = pairs.join(members, pairs["_t"] == members["_m"], "left_semi").checkpoint()
        new_size = kept.count()
        if new_size == size:
            break
        rounds += 1
        pairs, size = kept, new_size
    cond = pairs["_s"].eqNullSafe(df[src]) & (pairs["_t"] == df[tgt])
    return df.join(pairs, cond, "left_semi"), rounds


def keep_member_months(events: DataFrame, members: DataFrame, end: str, month: str = "ym",
                       member: str = "alt_src") -> DataFrame:
    """Keep events whose ``end`` is a member in the event's month (a semi join on actor and
    month against the member-months, a table of actors rather than events)."""
    m = members.select(F.col(member).alias("_a"), F.col(month).alias("_m")).distinct()
    return events.join(m, (events[end] == m["_a"]) & (events[month] == m["_m"]), "left_semi")


def keep_active_events(events: DataFrame, members: DataFrame, month: str = "ym",
                       src: str = "alt_src", tgt: str = "alt_tgt", member: str = "alt_src") -> DataFrame:
    """Keep events whose two ends are both members in the event's month (two semi joins)."""
    out = keep_member_months(events, members, src, month, member)
    return keep_member_months(out, members, tgt, month, member)
