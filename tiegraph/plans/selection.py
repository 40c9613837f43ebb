"""Selecting a conflict's events and actors, and the directed period networks between them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiegraph.functions import attributed_label, period_number
from tiegraph.operators.aggregates import directed_score, keep_by_sign, mean_by, score_summary
from tiegraph.operators.dedupe import keep_first
from tiegraph.operators.filters import (keep_member_targets as member_targets, material_actors,
                                        member_target_closure, opposed_actors, scope_events)
from tiegraph.operators.labels import drop_self_loops, named
from tiegraph.operators.numbering import extend_numbers, sequence_number
from tiegraph.plans import sql_parts as q
from tiegraph.plans.inputs import ACTION_COLUMNS, HOME, HOME_COW, Feed
from tiegraph.session import fresh_path, staged, work_dir

# Start dates of the custom periods ("waves") of the second conflict studied.
WAVE_BREAKS = [dt.date(2000, 9, 28), dt.date(2004, 11, 11), dt.date(2006, 1, 25), dt.date(2007, 6, 1)]

REPORT_KEYS = ["alt_src", "alt_tgt", "date", "cameo_code"]


def scope_conflict_events(spark: SparkSession, root: str) -> DataFrame:
    """Events of one conflict: in the home country, by domestic non-government actors or by
    foreign rebels, governments and opposition."""
    feed = Feed(spark, root)
    coded = feed.coded(feed.current, roles=("src",))
    return scope_events(coded, HOME, HOME_COW).select("event_id", "cow_src", "agent_src")


def dedupe_event_reports(spark: SparkSession, root: str) -> DataFrame:
    """Keep the first report (smallest id) of each source, target, day and action code."""
    ev = Feed(spark, root).events(attributed=False)
    return keep_first(ev, REPORT_KEYS).select(
        "event_id", "alt_src", "alt_tgt", F.col("date").alias("event_date"), "cameo_code")


def material_actor_filter(spark: SparkSession, root: str, home_cow: int = HOME_COW,
                          threshold: float = 5.0) -> DataFrame:
    """Keep actors that are domestic or took part in a material (|score| > t) action."""
    feed = Feed(spark, root)
    ev = feed.coded(feed.events(dated=False, attributed=False), roles=("src",), agents=False)
    ev = ev.where(F.col("alt_src").isNotNull())
    return material_actors(ev, "alt_src", home_cow, threshold).select(
        "alt_src", "domestic", "min_gold", "max_gold", "kept")


def opposed_actor_filter(spark: SparkSession, root: str, home_cow: int = HOME_COW) -> DataFrame:
    """Keep actors that are domestic or whose median score toward the home government is hostile."""
    feed = Feed(spark, root)
    ev = feed.events(dated=False, attributed=False).where(F.col("alt_src").isNotNull())
    ev = feed.coded(ev, roles=("src",), agents=False)
    ev = feed.coded(ev, roles=("tgt",))
    ev = ev.withColumn("gov_score", directed_score("cow_tgt", "agent_tgt", home_cow))
    return opposed_actors(ev, "alt_src", home_cow).select("alt_src", "domestic", "med_gov", "kept")


def actor_score_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per source actor: score statistics, material-weighted mean, material and verbal counts."""
    ev = Feed(spark, root).events(dated=False).where(F.col("alt_src").isNotNull())
    return score_summary(ev, "alt_src").select(
        "alt_src", "mean_gold", "median_gold", "min_gold", "max_gold", "weighted_mean",
        "n_material", "n_verbal")


def hostile_events_toward_government(spark: SparkSession, root: str, home_cow: int = HOME_COW) -> DataFrame:
    """Events with a negative score toward the home country's government."""
    feed = Feed(spark, root)
    ev = feed.coded(feed.events(), roles=("tgt",))
    ev = ev.withColumn("gov_score", directed_score("cow_tgt", "agent_tgt", home_cow))
    return ev.where(F.col("gov_score") < 0).select(
        "event_id", F.col("date").alias("event_date"), "source_name", "cameo_code", "gov_score")


def actor_year_spans(spark: SparkSession, root: str) -> DataFrame:
    """Network nodes: first and last year each source actor appears, and its event count."""
    ev = named(Feed(spark, root).events(), roles=("src",))
    return ev.groupBy("alt_src").agg(
        F.min(F.year("date")).alias("first_year"), F.max(F.year("date")).alias("last_year"),
        F.count(F.lit(1)).alias("n_events"))


def actor_ids(ev: DataFrame, label: str = "alt_src") -> DataFrame:
    """Dense ids 1..n for labels by first appearance (smallest event id), ties by label."""
    first = ev.groupBy(label).agg(F.min("event_id").alias("first_event"))
    return sequence_number(first, ["first_event", label], "id").select(label, "id", "first_event")


def actor_ids_by_first_appearance(spark: SparkSession, root: str) -> DataFrame:
    """Number source actors densely from 1 in order of first appearance."""
    ev = named(Feed(spark, root).events(dated=False), roles=("src",))
    return actor_ids(ev)


def cooperation_edges(ev: DataFrame, period: str, within: Sequence[str] = ()) -> DataFrame:
    """Mean score per ordered named pair and period after dedupe, cooperative ties only;
    separately for every value of the ``within`` columns, such as a case or a country."""
    ev = drop_self_loops(named(ev))
    ev = keep_first(ev, [*within, *REPORT_KEYS])
    means = mean_by(ev, [*within, "alt_src", "alt_tgt", period], "goldstein", "mean_gold")
    return keep_by_sign(means, "mean_gold", 1)


def growing_actor_ids(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Actor ids that last: deliveries are taken in year by year, known actors keep their id and new
    ones get the next numbers. ``output`` may hold the ids of earlier runs."""
    path = output or fresh_path(spark, "actor_ids")
    rows = Feed(spark, root).raw.select(F.year("loaded_at").alias("batch"), "event_id",
                                        attributed_label("source_name", "source_country").alias("alt_src"))
    firsts = staged(named(rows, roles=("src",)).groupBy("batch", "alt_src").agg(F.min("event_id").alias("first_event")),
                    "first_events")
    for batch in sorted(r["batch"] for r in firsts.select("batch").distinct().collect()):
        extend_numbers(spark, path, firsts.where(F.col("batch") == batch), "alt_src", ["first_event", "alt_src"], batch)
    return spark.read.schema("alt_src string, id long, first_batch int").parquet(path)


def yearly_cooperation_edges(spark: SparkSession, root: str) -> DataFrame:
    """Which actors cooperated with which, each year: positive mean score per ordered pair."""
    ev = Feed(spark, root).events(columns=ACTION_COLUMNS).withColumn("year", F.year("date"))
    return cooperation_edges(ev, "year").select("alt_src", "alt_tgt", "year", "mean_gold", "n_events")


def wave_cooperation_edges(spark: SparkSession, root: str) -> DataFrame:
    """Positive mean score per ordered pair and custom period (wave)."""
    ev = Feed(spark, root).events().withColumn("wave", period_number("date", WAVE_BREAKS))
    return cooperation_edges(ev, "wave").select("alt_src", "alt_tgt", "wave", "mean_gold")


def wave_periods(spark: SparkSession, root: str) -> DataFrame:
    """Wave of every current event: the number of wave starts on or before its date."""
    ev = Feed(spark, root).events(attributed=False)
    return ev.select("event_id", F.col("date").alias("event_date"),
                     period_number("date", WAVE_BREAKS).alias("wave"))


def number_events(spark: SparkSession, root: str) -> DataFrame:
    """Sequential numbers 1..n by date, then id, without one global sort partition."""
    ev = Feed(spark, root).events(attributed=False).select("event_id", F.col("date").alias("event_date"))
    return sequence_number(ev, ["event_date", "event_id"], "seq")


def keep_member_targets(spark: SparkSession, root: str, allow: tuple[str, ...] = ("Government",)) -> DataFrame:
    """Keep events whose target is also a source somewhere, or allow-listed (one pass)."""
    ev = Feed(spark, root).events(dated=False, attributed=False)
    return member_targets(ev, allow).select("event_id", "alt_src", "alt_tgt")


def member_targets_closure(spark: SparkSession, root: str,
                           allow: tuple[str, ...] = ("Government",)) -> DataFrame:
    """Repeat the member-target filter to a fixed point; ``rounds`` counts removing passes."""
    work_dir(spark)
    ev = Feed(spark, root).events(dated=False, attributed=False)
    kept, rounds = member_target_closure(ev, allow)
    return kept.select("event_id", "alt_src", "alt_tgt", F.lit(rounds).cast("int").alias("rounds"))


_EV = q.events_cte()
_EV_PLAIN = q.events_cte(attributed_labels=False)

GROWING_ACTOR_IDS_SQL = f"""
WITH l AS (SELECT {q.attributed('source_name', 'source_country')} AS alt_src, year(loaded_at) AS b, event_id FROM raw_events),
f AS (SELECT alt_src, min(b) AS first_batch FROM l WHERE alt_src IS NOT NULL AND alt_src <> 'Unattributed' GROUP BY 1),
e AS (SELECT f.alt_src, first_batch, min(event_id) AS first_event FROM f JOIN l ON l.alt_src = f.alt_src AND l.b = f.first_batch GROUP BY 1, 2)
SELECT alt_src, row_number() OVER (ORDER BY first_batch, first_event, alt_src) AS id, CAST(first_batch AS INTEGER) AS first_batch FROM e
"""

YEARLY_COOPERATION_EDGES_SQL = f"""
WITH {q.CURRENT}, {_EV},
named AS (SELECT * FROM ev WHERE alt_src IS NOT NULL AND alt_tgt IS NOT NULL
          AND alt_src <> 'Unattributed' AND alt_tgt <> 'Unattributed' AND alt_src <> alt_tgt),
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY alt_src, alt_tgt, date, cameo_code
           ORDER BY event_id) AS k FROM named) WHERE k = 1)
SELECT alt_src, alt_tgt, CAST(year(date) AS INTEGER) AS year, avg(goldstein) AS mean_gold,
       count(*) AS n_events
FROM firsts GROUP BY 1, 2, 3 HAVING avg(goldstein) > 0
"""

WAVE_COOPERATION_EDGES_SQL = f"""
WITH {q.CURRENT}, {_EV},
named AS (SELECT * FROM ev WHERE alt_src IS NOT NULL AND alt_tgt IS NOT NULL
          AND alt_src <> 'Unattributed' AND alt_tgt <> 'Unattributed' AND alt_src <> alt_tgt),
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY alt_src, alt_tgt, date, cameo_code
           ORDER BY event_id) AS k FROM named) WHERE k = 1)
SELECT alt_src, alt_tgt,
       CAST((date >= DATE '2000-09-28')::INT + (date >= DATE '2004-11-11')::INT
            + (date >= DATE '2006-01-25')::INT + (date >= DATE '2007-06-01')::INT AS INTEGER) AS wave,
       avg(goldstein) AS mean_gold
FROM firsts GROUP BY 1, 2, 3 HAVING avg(goldstein) > 0
"""

WAVE_PERIODS_SQL = f"""
WITH {q.CURRENT}, {_EV_PLAIN}
SELECT event_id, date AS event_date,
       CAST((date >= DATE '2000-09-28')::INT + (date >= DATE '2004-11-11')::INT
            + (date >= DATE '2006-01-25')::INT + (date >= DATE '2007-06-01')::INT AS INTEGER) AS wave
FROM ev
"""

NUMBER_EVENTS_SQL = f"""
WITH {q.CURRENT}, {_EV_PLAIN}
SELECT event_id, date AS event_date, row_number() OVER (ORDER BY date, event_id) AS seq FROM ev
"""

DEDUPE_EVENT_REPORTS_SQL = f"""
WITH {q.CURRENT}, {_EV_PLAIN}
SELECT event_id, alt_src, alt_tgt, date AS event_date, cameo_code FROM (
  SELECT *, row_number() OVER (PARTITION BY alt_src, alt_tgt, date, cameo_code ORDER BY event_id) AS k
  FROM ev) WHERE k = 1
"""

SCOPE_CONFLICT_EVENTS_SQL = f"""
WITH {q.CURRENT}, {q.LOOKUPS}, {q.events_cte(dated=False, coded=True)}
SELECT event_id, CAST(cow_src AS INTEGER) AS cow_src, agent_src FROM ev
WHERE location_country = 'Zarvona'
  AND ((cow_src = 512 AND agent_src <> 'GOV') OR (cow_src <> 512 AND agent_src IN ('REB', 'GOV', 'OPP')))
"""

MATERIAL_ACTOR_FILTER_SQL = f"""
WITH {q.CURRENT}, {q.LOOKUPS}, {q.events_cte(dated=False, coded=True, attributed_labels=False)},
s AS (SELECT alt_src, bool_or(cow_src = 512) AS domestic, min(goldstein) AS min_gold,
      max(goldstein) AS max_gold FROM ev WHERE alt_src IS NOT NULL GROUP BY alt_src)
SELECT *, domestic OR coalesce(min_gold < -5, false) OR coalesce(max_gold > 5, false) AS kept FROM s
"""

OPPOSED_ACTOR_FILTER_SQL = f"""
WITH {q.CURRENT}, {q.LOOKUPS}, {q.events_cte(dated=False, coded=True, attributed_labels=False)},
s AS (SELECT alt_src, bool_or(cow_src = 512) AS domestic,
      median(CASE WHEN cow_tgt = 512 AND agent_tgt = 'GOV' THEN goldstein END) AS med_gov
      FROM ev WHERE alt_src IS NOT NULL GROUP BY alt_src)
SELECT alt_src, domestic, CAST(med_gov AS DOUBLE) AS med_gov, domestic OR coalesce(med_gov < 0, false) AS kept FROM s
"""

ACTOR_SCORE_SUMMARY_SQL = f"""
WITH {q.CURRENT}, {q.events_cte(dated=False)}
SELECT alt_src, avg(goldstein) AS mean_gold, CAST(median(goldstein) AS DOUBLE) AS median_gold,
       min(goldstein) AS min_gold, max(goldstein) AS max_gold,
       avg(CASE WHEN goldstein < -5 THEN goldstein * 3 ELSE goldstein END) AS weighted_mean,
       count(*) FILTER (WHERE goldstein < -5) AS n_material,
       count(*) FILTER (WHERE goldstein > -5 AND goldstein < 0) AS n_verbal
FROM ev WHERE alt_src IS NOT NULL GROUP BY alt_src
"""

HOSTILE_EVENTS_TOWARD_GOVERNMENT_SQL = f"""
WITH {q.CURRENT}, {q.LOOKUPS}, {q.events_cte(coded=True)}
SELECT event_id, date AS event_date, source_name, cameo_code, goldstein AS gov_score FROM ev
WHERE cow_tgt = 512 AND agent_tgt = 'GOV' AND goldstein < 0
"""

ACTOR_YEAR_SPANS_SQL = f"""
WITH {q.CURRENT}, {_EV}
SELECT alt_src, CAST(min(year(date)) AS INTEGER) AS first_year, CAST(max(year(date)) AS INTEGER) AS last_year,
       count(*) AS n_events
FROM ev WHERE alt_src IS NOT NULL AND alt_src <> 'Unattributed' GROUP BY alt_src
"""

ACTOR_IDS_BY_FIRST_APPEARANCE_SQL = f"""
WITH {q.CURRENT}, {q.events_cte(dated=False)},
f AS (SELECT alt_src, min(event_id) AS first_event FROM ev
      WHERE alt_src IS NOT NULL AND alt_src <> 'Unattributed' GROUP BY alt_src)
SELECT alt_src, row_number() OVER (ORDER BY first_event, alt_src) AS id, first_event FROM f
"""

KEEP_MEMBER_TARGETS_SQL = f"""
WITH {q.CURRENT}, {q.events_cte(dated=False, attributed_labels=False)}
SELECT event_id, alt_src, alt_tgt FROM ev
WHERE alt_tgt IN (SELECT alt_src FROM ev WHERE alt_src IS NOT NULL) OR alt_tgt IN ('Government')
"""
