"""Resolving actor names to groups: memberships on the day, label rules, exclusions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiegraph.operators.dedupe import keep_first_attributed
from tiegraph.operators.labels import (attach_display_labels, collapse_foreign_governments as collapse,
                                       revert_generic_labels as revert)
from tiegraph.operators.memberships import (explode_groups, group_periods, groups_on_day,
                                            prepare_memberships, wide_memberships)
from tiegraph.operators.rules import drop_excluded, rewrite_labels, split_labels
from tiegraph.plans import sql_parts as q
from tiegraph.plans.inputs import ACTION_COLUMNS, HOME_COW, Feed
from tiegraph.functions import attributed_label
from tiegraph.sources.tables import read_csv_table, write_csv_table, write_new
from tiegraph.session import fresh_path

# Labels too generic to be an actor: the home and a neighbouring country, and an office.
GENERIC_LABELS = ("Zarvona", "Halvenia", "Office")


def load_memberships(spark: SparkSession, root: str) -> DataFrame:
    """Individuals' dated memberships, open bounds filled, numbered per person by line order."""
    return prepare_memberships(Feed(spark, root).table("actor_memberships"))


def wide_membership_export(spark: SparkSession, root: str) -> DataFrame:
    """One row per person with numbered group, start and end columns for every membership."""
    return wide_memberships(load_memberships(spark, root))


def membership_periods(spark: SparkSession, root: str) -> DataFrame:
    """Each person's history of memberships, as periods in which the list of groups stays the same."""
    named = load_memberships(spark, root).where(F.col("affiliation").isNotNull())
    return group_periods(named).select("actor", "from_date", "to_date", "groups",
                                       F.size("groups").cast("int").alias("n_groups"))


def active_group_lists(spark: SparkSession, root: str) -> DataFrame:
    """Per event and role, the groups the named person belonged to on the event day."""
    feed = Feed(spark, root)
    ev = feed.events(attributed=False)
    ends = ev.select("event_id", "date", F.inline(F.array(
        F.struct(F.lit("src").alias("role"), F.col("source_name").alias("name")),
        F.struct(F.lit("tgt").alias("role"), F.col("target_name").alias("name")))))
    found = groups_on_day(ends, feed.group_periods, "name")
    return found.where(F.size("groups") > 0).select(
        "event_id", "role", "groups", F.size("groups").cast("int").alias("n_groups"))


def enriched_events(feed: Feed) -> DataFrame:
    """Current dated events with month, labels, duplicate reports removed and group lists."""
    ev = feed.events(columns=[*ACTION_COLUMNS, "publisher", "location_country"])
    ev = keep_first_attributed(ev, ["source_name", "target_name", "date", "cameo_code"])
    ev = groups_on_day(ev, feed.group_periods, "source_name", out="src_groups")
    ev = groups_on_day(ev, feed.group_periods, "target_name", out="tgt_groups")
    return ev.withColumn("ym", F.trunc("date", "month"))


ENRICHED_COLUMNS = ["event_id", "event_date", "ym", "alt_src", "alt_tgt", "src_groups", "tgt_groups"]


def enrich_events(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Enriched events written as Parquet partitioned by year, read back from the output."""
    ev = enriched_events(Feed(spark, root))
    out = ev.select("event_id", F.col("date").alias("event_date"), "ym", "alt_src", "alt_tgt",
                    "src_groups", "tgt_groups", "source_name", "target_name", "source_country",
                    "target_country", "cameo_code", "goldstein", "location_country", "publisher",
                    F.year("date").alias("year"))
    path = output or fresh_path(spark, "enriched_events")
    write_new(out, path, partition_by=["year"])
    return spark.read.parquet(path).select(*ENRICHED_COLUMNS)


def reload_enriched_events(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The enriched events handed on as a CSV table for other tools, and loaded back from it.

    An event end without groups is written as a missing value, as other tools expect."""
    events = enrich_events(spark, root)
    path = output or fresh_path(spark, "enriched_events_csv")
    known = {c: F.array_compact(c) for c in ("src_groups", "tgt_groups")}
    write_csv_table(events.withColumns({c: F.when(F.size(g) > 0, g) for c, g in known.items()}), path)
    return read_csv_table(spark, path, events.schema)


def explode_source_groups(spark: SparkSession, root: str) -> DataFrame:
    """One row per group the source belonged to on the day; no group keeps the label."""
    feed = Feed(spark, root)
    ev = feed.events()
    ev = groups_on_day(ev, feed.group_periods, "source_name", out="src_groups")
    return explode_groups(ev, "src_groups", "alt_src").select("event_id", "seq", "label", "goldstein")


def _ruled(feed: Feed, role: str = "src") -> DataFrame:
    ev = feed.events(attributed=False).withColumn("label", F.col("alt_src"))
    return rewrite_labels(ev, feed.rules(role), "label", "source_name")


def apply_label_rules(spark: SparkSession, root: str) -> DataFrame:
    """Source labels rewritten by the ordered, dated rule list; each rule sees the last result."""
    return _ruled(Feed(spark, root)).select("event_id", "label")


def resolve_alias_chains(spark: SparkSession, root: str) -> DataFrame:
    """The final name of every actor alias, through chains of any length, and how many events carry
    the alias; aliases that run in circles are marked."""
    feed = Feed(spark, root)
    ends = F.array(F.struct(F.lit("src").alias("role"), F.col("alt_src").alias("label")),
                   F.struct(F.lit("tgt").alias("role"), F.col("alt_tgt").alias("label")))
    uses = feed.events(attributed=False).select(F.inline(ends)).groupBy("role", "label").agg(F.count("*").alias("n_events"))
    return feed.final_names.join(uses, ["role", "label"], "left").select(
        "role", "label", "final_label", "n_steps", "circular", F.coalesce("n_events", F.lit(0)).cast("long").alias("n_events"))


def split_multi_labels(spark: SparkSession, root: str) -> DataFrame:
    """One row per group named in a combined label 'A; B', numbered from 1."""
    return split_labels(_ruled(Feed(spark, root))).select("event_id", "part_no", "label")


def exclude_listed_actors(spark: SparkSession, root: str) -> DataFrame:
    """Ids of the events that no exclusion matches at its end, within its date range."""
    feed = Feed(spark, root)
    ev = feed.events(attributed=False)
    ev = drop_excluded(ev, feed.exclusions("src"), "alt_src", "source_name")
    return drop_excluded(ev, feed.exclusions("tgt"), "alt_tgt", "target_name").select("event_id")


def collapse_foreign_governments(spark: SparkSession, root: str, home_cow: int = HOME_COW) -> DataFrame:
    """Foreign government sources relabelled 'Government of <country>'."""
    feed = Feed(spark, root)
    ev = feed.coded(feed.events(dated=False, attributed=False), roles=("src",))
    return collapse(ev.withColumn("label", F.col("alt_src")), home_cow).select("event_id", "label")


def revert_generic_labels(spark: SparkSession, root: str) -> DataFrame:
    """Generic labels (a bare country, an office) sent back to the raw source name."""
    ev = Feed(spark, root).events(dated=False, attributed=False).withColumn("label", F.col("alt_src"))
    return revert(ev, GENERIC_LABELS).select("event_id", "label")


def actor_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Each label with the distinct raw names that produce it, over both roles and all rows."""
    raw = Feed(spark, root).raw
    ends = F.array(F.struct(attributed_label("source_name", "source_country").alias("label"),
                            F.col("source_name").alias("raw_name")),
                   F.struct(attributed_label("target_name", "target_country").alias("label"),
                            F.col("target_name").alias("raw_name")))
    pairs = raw.select(F.inline(ends)).where(F.col("label").isNotNull() & F.col("raw_name").isNotNull())
    return pairs.groupBy("label", "raw_name").agg(F.count(F.lit(1)).alias("n_events"))


def display_labels(spark: SparkSession, root: str) -> DataFrame:
    """Every source label with its short display name, empty where none is known."""
    feed = Feed(spark, root)
    labels = (feed.raw.select(attributed_label("source_name", "source_country").alias("label"))
              .where(F.col("label").isNotNull()).distinct())
    return attach_display_labels(labels, feed.table("actor_labels")).select("label", "abbrev")


def resolve_sources(feed: Feed, ev: DataFrame | None = None, label: str = "label") -> DataFrame:
    """Full source resolution: groups on the day replace the label, label rules rewrite it,
    exclusions drop rows, and combined labels split into one row per group."""
    ev = feed.events() if ev is None else ev
    ev = groups_on_day(ev, feed.group_periods, "source_name", out="src_groups")
    ev = explode_groups(ev, "src_groups", "alt_src", out=label, seq="group_seq")
    ev = rewrite_labels(ev, feed.rules("src"), label, "source_name")
    ev = drop_excluded(ev, feed.exclusions("src"), label, "source_name")
    return split_labels(ev, label)


def resolve_source_actors(spark: SparkSession, root: str) -> DataFrame:
    """One row per event and resolved source group."""
    out = resolve_sources(Feed(spark, root))
    return out.select("event_id", "group_seq", "part_no", "label", "source_name", "date", "goldstein")


def specific_actor_names(spark: SparkSession, root: str) -> DataFrame:
    """Specific names of both ends of every feed row; own-country names become 'Unattributed'."""
    raw = Feed(spark, root).raw
    return raw.select("event_id", "loaded_at",
                      attributed_label("source_name", "source_country").alias("alt_src"),
                      attributed_label("target_name", "target_country").alias("alt_tgt"))


MEMBERS_CTE = f"""m AS (SELECT actor, line_no, affiliation,
  CASE WHEN start_date = 'beginning of time' THEN DATE '1995-01-01'
       ELSE CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) END AS start_date,
  CASE WHEN end_date = 'end of time' THEN DATE '2014-12-31'
       ELSE CAST(try_strptime(end_date, '%Y-%m-%d') AS DATE) END AS end_date
  FROM actor_memberships WHERE actor_type = 'Individual')"""

LOAD_MEMBERSHIPS_SQL = f"""
WITH {MEMBERS_CTE.replace("SELECT actor, line_no, affiliation,", "SELECT actor, line_no, affiliation, location,")}
SELECT actor, CAST(row_number() OVER (PARTITION BY actor ORDER BY line_no) AS INTEGER) AS num,
       line_no, location, affiliation, start_date, end_date FROM m
"""

# Every single day of a membership, then runs of days with the same list.
MEMBERSHIP_PERIODS_SQL = f"""
WITH {MEMBERS_CTE},
days AS (SELECT actor, line_no, affiliation, CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS day
         FROM m WHERE affiliation IS NOT NULL AND start_date <= end_date),
lists AS (SELECT actor, day, list(affiliation ORDER BY line_no) AS groups FROM days GROUP BY actor, day),
runs AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY actor, groups ORDER BY day) AS INTEGER) AS run FROM lists)
SELECT actor, min(day) AS from_date, max(day) AS to_date, groups, CAST(len(groups) AS INTEGER) AS n_groups
FROM runs GROUP BY actor, groups, run
"""

ACTIVE_GROUP_LISTS_SQL = f"""
WITH {q.CURRENT}, {q.events_cte(attributed_labels=False)}, {MEMBERS_CTE},
ends AS (SELECT event_id, 'src' AS role, source_name AS name, date FROM ev
         UNION ALL SELECT event_id, 'tgt', target_name, date FROM ev)
SELECT event_id, role, list(affiliation ORDER BY line_no) AS groups, CAST(count(*) AS INTEGER) AS n_groups
FROM ends JOIN m ON m.actor = ends.name AND m.start_date <= ends.date AND ends.date <= m.end_date
GROUP BY event_id, role
"""

ENRICH_EVENTS_SQL = f"""
WITH {q.CURRENT}, {q.events_cte()}, {MEMBERS_CTE},
un AS (SELECT * FROM ev WHERE coalesce(alt_src = 'Unattributed', false) OR coalesce(alt_tgt = 'Unattributed', false)),
nm AS (SELECT * EXCLUDE (k) FROM (SELECT *, row_number() OVER (PARTITION BY source_name, target_name, date, cameo_code
       ORDER BY event_id) AS k FROM ev WHERE NOT (coalesce(alt_src = 'Unattributed', false)
       OR coalesce(alt_tgt = 'Unattributed', false))) WHERE k = 1),
kept AS (SELECT * FROM un UNION ALL SELECT * FROM nm),
sg AS (SELECT event_id, list(affiliation ORDER BY line_no) AS g FROM kept JOIN m ON m.actor = kept.source_name
       AND m.start_date <= kept.date AND kept.date <= m.end_date GROUP BY event_id),
tg AS (SELECT event_id, list(affiliation ORDER BY line_no) AS g FROM kept JOIN m ON m.actor = kept.target_name
       AND m.start_date <= kept.date AND kept.date <= m.end_date GROUP BY event_id)
SELECT kept.event_id, kept.date AS event_date, date_trunc('month', kept.date)::DATE AS ym, alt_src, alt_tgt,
       coalesce(sg.g, []::VARCHAR[]) AS src_groups, coalesce(tg.g, []::VARCHAR[]) AS tgt_groups
FROM kept LEFT JOIN sg USING (event_id) LEFT JOIN tg USING (event_id)
"""

EXPLODE_SOURCE_GROUPS_SQL = f"""
WITH {q.CURRENT}, {q.events_cte()}, {MEMBERS_CTE},
hit AS (SELECT event_id, affiliation, line_no FROM ev JOIN m ON m.actor = ev.source_name
        AND m.start_date <= ev.date AND ev.date <= m.end_date WHERE affiliation IS NOT NULL)
SELECT event_id, CAST(row_number() OVER (PARTITION BY event_id ORDER BY line_no) AS INTEGER) AS seq,
       affiliation AS label, goldstein FROM hit JOIN ev USING (event_id)
UNION ALL
SELECT event_id, 1, alt_src, goldstein FROM ev WHERE event_id NOT IN (SELECT event_id FROM hit)
"""

SPECIFIC_ACTOR_NAMES_SQL = f"""
SELECT event_id, loaded_at, {q.attributed('source_name', 'source_country')} AS alt_src,
       {q.attributed('target_name', 'target_country')} AS alt_tgt FROM raw_events
"""

REVERT_GENERIC_LABELS_SQL = f"""
WITH {q.CURRENT}, {q.events_cte(dated=False, attributed_labels=False)}
SELECT event_id, CASE WHEN alt_src IN ('Zarvona', 'Halvenia', 'Office') THEN source_name ELSE alt_src END AS label
FROM ev
"""

COLLAPSE_FOREIGN_GOVERNMENTS_SQL = f"""
WITH {q.CURRENT}, {q.LOOKUPS}, {q.events_cte(dated=False, attributed_labels=False, coded=True)}
SELECT event_id, CASE WHEN agent_src = 'GOV' AND cow_src <> 512 AND source_country IS NOT NULL
                      THEN 'Government of ' || source_country ELSE alt_src END AS label FROM ev
"""

ACTOR_NAME_VARIANTS_SQL = f"""
WITH ends AS (SELECT {q.attributed('source_name', 'source_country')} AS label, source_name AS raw_name FROM raw_events
              UNION ALL SELECT {q.attributed('target_name', 'target_country')}, target_name FROM raw_events)
SELECT label, raw_name, count(*) AS n_events FROM ends
WHERE label IS NOT NULL AND raw_name IS NOT NULL GROUP BY 1, 2
"""

DISPLAY_LABELS_SQL = f"""
WITH l AS (SELECT DISTINCT {q.attributed('source_name', 'source_country')} AS label FROM raw_events)
SELECT label, coalesce(a.abbrev, '') AS abbrev FROM l LEFT JOIN actor_labels a ON a.actor = l.label
WHERE label IS NOT NULL
"""

_RULE_MATCH = """(r.match_label IS NULL OR r.match_label = {lab}) AND (r.match_name IS NULL OR r.match_name = {name})
  AND (r.date_from IS NULL OR {day} >= r.date_from) AND (r.date_to IS NULL OR {day} <= r.date_to)"""

EXCLUDE_LISTED_ACTORS_SQL = f"""
WITH {q.CURRENT}, {q.events_cte(attributed_labels=False)}
SELECT event_id FROM ev e WHERE NOT EXISTS (
  SELECT 1 FROM actor_exclusions r WHERE (r.role = 'src' AND
  {_RULE_MATCH.format(lab='e.alt_src', name='e.source_name', day='e.date')}) OR (r.role = 'tgt' AND
  {_RULE_MATCH.format(lab='e.alt_tgt', name='e.target_name', day='e.date')}))
"""

APPLY_LABEL_RULES_SQL = f"""
WITH RECURSIVE {q.CURRENT}, {q.events_cte(attributed_labels=False)},
rs AS (SELECT row_number() OVER (ORDER BY rule_seq) AS i, * FROM label_rules WHERE role = 'src'),
fold AS (
  SELECT event_id, source_name, date, alt_src AS label, 0::BIGINT AS i FROM ev
  UNION ALL
  SELECT f.event_id, f.source_name, f.date,
         CASE WHEN coalesce({_RULE_MATCH.format(lab='f.label', name='f.source_name', day='f.date')}, false)
              THEN r.new_label ELSE f.label END, r.i
  FROM fold f JOIN rs r ON r.i = f.i + 1)
SELECT event_id, label FROM fold WHERE i = (SELECT coalesce(max(i), 0) FROM rs)
"""

RESOLVE_ALIAS_CHAINS_SQL = f"""
WITH RECURSIVE {q.CURRENT}, {q.events_cte(attributed_labels=False)},
al AS (SELECT role, match_label AS label, arg_min(new_label, rule_seq) AS nxt FROM label_rules
       WHERE match_label IS NOT NULL AND match_name IS NULL AND date_from IS NULL AND date_to IS NULL
       AND match_label <> new_label GROUP BY 1, 2),
walk AS (SELECT role, label, nxt AS final_label, 1 AS n_steps FROM al
         UNION ALL SELECT w.role, w.label, a.nxt, n_steps + 1 FROM walk w JOIN al a ON a.role = w.role AND a.label = w.final_label
         WHERE n_steps <= (SELECT count(*) FROM al)),
done AS (SELECT * FROM walk w WHERE NOT EXISTS (SELECT 1 FROM al a WHERE a.role = w.role AND a.label = w.final_label)),
uses AS (SELECT role, label, count(*) AS n FROM (SELECT 'src' AS role, alt_src AS label FROM ev
         UNION ALL SELECT 'tgt', alt_tgt FROM ev) GROUP BY 1, 2)
SELECT al.role, al.label, d.final_label, CAST(d.n_steps AS INTEGER) AS n_steps, d.label IS NULL AS circular,
       coalesce(u.n, 0) AS n_events
FROM al LEFT JOIN done d ON d.role = al.role AND d.label = al.label LEFT JOIN uses u ON u.role = al.role AND u.label = al.label
"""

SPLIT_MULTI_LABELS_SQL = APPLY_LABEL_RULES_SQL.replace(
    "SELECT event_id, label FROM fold WHERE i = (SELECT coalesce(max(i), 0) FROM rs)",
    """, final AS (SELECT event_id, coalesce(string_split(label, '; '), [NULL]) AS parts FROM fold
               WHERE i = (SELECT coalesce(max(i), 0) FROM rs))
SELECT event_id, CAST(generate_subscripts(parts, 1) AS INTEGER) AS part_no, unnest(parts) AS label FROM final""")
