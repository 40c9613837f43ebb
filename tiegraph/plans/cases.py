"""Comparing conflicts: networks of several cases, and every country's actors beside its conflicts.

A case is a SQL condition over coded events, so it can combine places, countries, roles, dates
and names in any way.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiegraph.operators.coding import convert_country_codes, country_lookup, latest_by_line, with_country
from tiegraph.operators.conflicts import internal_conflicts
from tiegraph.operators.labels import named
from tiegraph.plans import sql_parts as q
from tiegraph.plans.inputs import Feed
from tiegraph.plans.selection import cooperation_edges
from tiegraph.session import staged

# Conflicts compared with each other, each with the condition its events meet.
CASES = {
    "home": """location_country = 'Zarvona' AND (cow_src = 512 AND agent_src <> 'GOV'
               OR cow_src <> 512 AND agent_src IN ('REB', 'GOV', 'OPP'))""",
    "territory": """iso_src = 'HLV' AND location_country IN ('Halvenia', 'Kestoria')
                    OR source_name = 'Green Tide Union'""",
    "province": "location_country = 'Kestoria' AND cow_src = 641 AND agent_src <> 'GOV'",
    "internal": "cow_src = 512 AND cow_tgt = 512 AND agent_src NOT IN ('BUS', 'GOV')",
    "dated": """cow_src = 512 AND agent_src NOT IN ('BUS', 'GOV') AND cow_tgt IN (512, 566)
                AND date > DATE '2003-03-31'""",
}

# Places left out of the list of countries in conflict, and codes that differ from the dictionary.
EXCLUDED_LOCATIONS = ("Halvenia", "Drassen")
CODE_OVERRIDES = {"Lobelhalesh": 641, "Teluria": 374}


def conflict_case_networks(spark: SparkSession, root: str, cases: Mapping[str, str] = CASES) -> DataFrame:
    """Yearly cooperation ties of every case; an event counts in each case whose condition it meets."""
    feed = Feed(spark, root)
    ev = named(feed.coded(feed.events()))
    met = F.array_compact(F.array(*[F.when(F.expr(condition), F.lit(name)) for name, condition in cases.items()]))
    ev = ev.select("event_id", "alt_src", "alt_tgt", "date", "cameo_code", "goldstein", F.year("date").alias("year"),
                   F.explode(met).alias("case_name"))
    return cooperation_edges(ev, "year", within=["case_name"]).select(
        "case_name", "alt_src", "alt_tgt", "year", "mean_gold", "n_events")


def conflict_year_panel(spark: SparkSession, root: str) -> DataFrame:
    """Per country and year: actors, cooperative ties and their density, hostile events toward
    the government, and the country's internal conflicts.

    An event belongs to the country it happened in, if its source is a domestic actor outside
    the government or a foreign rebel, government or opposition actor.
    """
    feed = Feed(spark, root)
    ev = with_country(feed.coded(feed.events()), "location_country", None, "cow", feed.dicts)
    domestic = F.col("cow_src") == F.col("cow")
    ev = ev.where((F.col("cow") != 0) & F.when(domestic, F.col("agent_src") != "GOV").otherwise(
        F.col("agent_src").isin("REB", "GOV", "OPP")))
    hostile = (F.col("goldstein") < 0) & (F.col("cow_tgt") == F.col("cow")) & (F.col("agent_tgt") == "GOV")
    ev = staged(ev.select("cow", F.year("date").alias("year"), "event_id", "alt_src", "alt_tgt", "date", "cameo_code",
                          "goldstein", F.coalesce(hostile, F.lit(False)).alias("hostile")), "located_events")
    keys = ["cow", "year"]
    actors = named(ev, roles=("src",)).select(*keys, "alt_src").distinct()
    ties = cooperation_edges(ev, "year", within=["cow"]).join(
        actors.withColumnRenamed("alt_src", "alt_tgt"), [*keys, "alt_tgt"], "left_semi")
    conflicts = internal_conflicts(feed.table("conflict_years")).groupBy(*keys).agg(
        F.count_distinct("conflict_id").alias("n_conflicts"), F.max("intensity").cast("int").alias("max_intensity"))
    panel = (ev.groupBy(*keys).agg(F.count_if("hostile").alias("n_hostile"))
             .join(actors.groupBy(*keys).agg(F.count("*").alias("n_actors")), keys, "left")
             .join(ties.groupBy(*keys).agg(F.count("*").alias("n_ties")), keys, "left")
             .join(conflicts, keys, "full")
             .fillna(0, ["n_actors", "n_ties", "n_hostile", "n_conflicts"]))
    pairs = F.col("n_actors") * (F.col("n_actors") - 1)
    return panel.select(*keys, "n_actors", "n_ties", F.when(pairs > 0, F.col("n_ties") / pairs).alias("density"),
                        "n_hostile", "n_conflicts", "max_intensity")


def conflict_country_activity(spark: SparkSession, root: str, excluded: Sequence[str] = EXCLUDED_LOCATIONS,
                              overrides: Mapping[str, int] = CODE_OVERRIDES) -> DataFrame:
    """Countries with an internal conflict since 1995, less excluded places, with the number of
    events located there; ``overrides`` win over the dictionary's country codes."""
    feed = Feed(spark, root)
    codes = feed.table("country_codes")
    countries = internal_conflicts(feed.table("conflict_years"), excluded_locations=excluded).groupBy("cow").agg(
        F.min("year").cast("int").alias("first_year"), F.max("year").cast("int").alias("last_year"),
        F.count_distinct("conflict_id").alias("n_conflicts"))
    places = feed.events(attributed=False).groupBy("location_country").agg(F.count("*").alias("n"))
    located = convert_country_codes(places, country_lookup(codes), "location_country", "country", "cow", "cow",
                                    dict(overrides)).groupBy("cow").agg(F.sum("n").alias("n_events"))
    return (countries.join(latest_by_line(codes, "cow", ["iso"]), "cow", "left").join(located, "cow", "left")
            .select("cow", F.coalesce("iso", F.lit("---")).alias("iso"), "first_year", "last_year", "n_conflicts",
                    F.coalesce("n_events", F.lit(0)).alias("n_events")))


_CODED = f"{q.CURRENT}, {q.LOOKUPS}, {q.events_cte(coded=True)}"

CONFLICT_CASE_NETWORKS_SQL = f"""
WITH {_CODED},
cases AS ({' UNION ALL '.join(f"SELECT '{name}' AS case_name, * FROM ev WHERE {cond}" for name, cond in CASES.items())}),
firsts AS (SELECT * FROM cases WHERE alt_src <> 'Unattributed' AND alt_tgt <> 'Unattributed' AND alt_src <> alt_tgt
           QUALIFY row_number() OVER (PARTITION BY case_name, alt_src, alt_tgt, date, cameo_code ORDER BY event_id) = 1)
SELECT case_name, alt_src, alt_tgt, year(date) AS year, avg(goldstein) AS mean_gold, count(*) AS n_events
FROM firsts GROUP BY ALL HAVING avg(goldstein) > 0
"""

CONFLICT_YEAR_PANEL_SQL = f"""
WITH {_CODED},
kept AS (SELECT ev.*, cc.cow AS cow, year(date) AS year FROM ev JOIN cc ON cc.country = ev.location_country
         WHERE cc.cow <> 0 AND (cow_src = cc.cow AND agent_src <> 'GOV'
                                OR cow_src <> cc.cow AND agent_src IN ('REB', 'GOV', 'OPP'))),
actors AS (SELECT DISTINCT cow, year, alt_src FROM kept WHERE alt_src <> 'Unattributed'),
firsts AS (SELECT * FROM kept WHERE alt_src <> 'Unattributed' AND alt_src <> alt_tgt
           AND (cow, year, alt_tgt) IN (SELECT (cow, year, alt_src) FROM actors)
           QUALIFY row_number() OVER (PARTITION BY cow, alt_src, alt_tgt, date, cameo_code ORDER BY event_id) = 1),
ties AS (SELECT cow, year, alt_src, alt_tgt FROM firsts GROUP BY ALL HAVING avg(goldstein) > 0),
war AS (SELECT gwno_loc AS cow, year, count(DISTINCT conflict_id) AS n_conflicts, max(intensity) AS max_intensity
        FROM conflict_years WHERE conflict_type > 2 AND year >= 1995 AND gwno_loc IS NOT NULL GROUP BY ALL),
keys AS (SELECT cow, year FROM kept UNION SELECT cow, year FROM war),
counted AS (SELECT cow, year,
  (SELECT count(*) FROM actors a WHERE a.cow = keys.cow AND a.year = keys.year) AS n_actors,
  (SELECT count(*) FROM ties t WHERE t.cow = keys.cow AND t.year = keys.year) AS n_ties,
  (SELECT count(*) FROM kept k WHERE k.cow = keys.cow AND k.year = keys.year AND goldstein < 0
   AND cow_tgt = k.cow AND agent_tgt = 'GOV') AS n_hostile FROM keys)
SELECT cow, year, n_actors, n_ties, CASE WHEN n_actors > 1 THEN n_ties / (n_actors * (n_actors - 1)) END AS density,
       n_hostile, coalesce(n_conflicts, 0) AS n_conflicts, max_intensity
FROM counted LEFT JOIN war USING (cow, year)
"""

CONFLICT_COUNTRY_ACTIVITY_SQL = f"""
WITH {q.CURRENT}, {q.LOOKUPS}, {q.events_cte()},
war AS (SELECT gwno_loc AS cow, min(year) AS first_year, max(year) AS last_year,
               count(DISTINCT conflict_id) AS n_conflicts
        FROM conflict_years WHERE conflict_type > 2 AND year >= 1995 AND gwno_loc IS NOT NULL
        AND location NOT IN ('Halvenia', 'Drassen') GROUP BY 1),
isos AS (SELECT cow, arg_max(iso, line_no) AS iso FROM country_codes GROUP BY cow),
located AS (SELECT CASE location_country WHEN 'Lobelhalesh' THEN 641 WHEN 'Teluria' THEN 374 ELSE cc.cow END AS cow
            FROM ev LEFT JOIN cc ON cc.country = ev.location_country)
SELECT cow, coalesce(iso, '---') AS iso, first_year, last_year, n_conflicts,
       (SELECT count(*) FROM located WHERE located.cow = war.cow) AS n_events
FROM war LEFT JOIN isos USING (cow)
"""
