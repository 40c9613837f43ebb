"""Whole network jobs: from the feed to the tables a network study works with.

Each job scopes one conflict, resolves actor names to groups (memberships on the day, generic
labels, foreign governments, exclusions, ordered label rules, combined labels), selects the
relevant actors and writes its tables under one output folder:

* ``period_network``   - nodes with first and last period, directed cooperation edges per
  period, hostile events toward the government, and the id key with display names;
* ``monthly_network``  - hostile actor-months (membership) and edge events between members;
* ``event_network``    - per-actor score summaries and deduplicated edge events;
* ``dynamic_network``  - node spells, edge spells and the density series of the temporal
  cooperation network, from the monthly job's resolved events.

The resolved events feed several outputs, so they are written once to the output folder
and read back: the later tables read Parquet, not the whole lineage again.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiegraph.functions import UNATTRIBUTED, month_index, month_start, period_number
from tiegraph.operators.aggregates import directed_score, keep_by_sign, mean_by, score_summary, undirected_pair
from tiegraph.operators.aliases import apply_aliases
from tiegraph.operators.dedupe import keep_first
from tiegraph.operators.filters import (keep_member_months, keep_member_targets, material_actors,
                                        opposed_actors)
from tiegraph.operators.graph import density_series
from tiegraph.operators.labels import attach_display_labels
from tiegraph.operators.memberships import explode_groups, groups_on_day
from tiegraph.operators.numbering import sequence_number
from tiegraph.operators.panels import carry_forward, spells
from tiegraph.operators.rules import drop_excluded, rewrite_labels, split_labels
from tiegraph.plans.cases import CASES
from tiegraph.plans.inputs import ACTION_COLUMNS, HOME_COW, Feed
from tiegraph.plans.resolution import GENERIC_LABELS
from tiegraph.plans.selection import WAVE_BREAKS
from tiegraph.session import fresh_path, staged
from tiegraph.sources.tables import RAW_COLUMNS, write_new

ROLE_COLUMNS = {"src": ("source_name", "alt_src", "agent_src", "cow_src", "source_country"),
                "tgt": ("target_name", "alt_tgt", "agent_tgt", "cow_tgt", "target_country")}


@dataclass(frozen=True)
class NetworkConfig:
    """How one conflict's network is built.

    ``scope`` is a SQL condition over coded events: places, countries, roles, dates and names
    in any combination (see ``cases.CASES``).
    ``period``: 'year', 'wave' (numbered from ``breaks``) or 'month'. ``steps`` lists the
    resolution steps applied to each end after the groups on the day, in order: 'revert'
    (generic labels back to the raw name), 'collapse' (foreign governments), 'named' (drop
    rows unnamed at this end), 'named_both' (drop rows unnamed at either end, the other end
    as far as it is resolved), 'exclude' (exclusion list), 'aliases' (undated label rules followed to
    their final label in any order), 'rules' (ordered label rules) and
    'split' (combined labels; last where not listed). ``target_steps`` replaces them for targets.
    Without ``source_groups``, sources keep their own names instead of their groups'.
    ``hostile_any_agent`` scores hostile events toward the home country whatever the target's
    role; otherwise only toward its government.
    """

    scope: str = CASES["home"]
    home_cow: int = HOME_COW
    period: str = "year"
    breaks: tuple[dt.date, ...] = tuple(WAVE_BREAKS)
    steps: tuple[str, ...] = ("revert", "collapse", "named", "exclude", "rules")
    target_steps: tuple[str, ...] | None = None
    source_groups: bool = True
    generic_labels: tuple[str, ...] = GENERIC_LABELS
    material_threshold: float = 5.0
    material_filter: bool = True
    opposed_filter: bool = True
    allow_targets: tuple[str, ...] = ("Government",)
    hostile_any_agent: bool = False
    carry_months: int = 24
    spell_gap: int = 24
    axis: tuple[int, int, int] = (0, 237, 5)
    data_end: dt.date = dt.date(2014, 9, 1)


# The yearly network of the home conflict: generic labels and foreign governments first, then
# unnamed actors dropped at both ends (targets before they could be named), exclusions, rules.
YEARLY = NetworkConfig(steps=("revert", "collapse", "named_both", "exclude", "rules"))
# The same with every alias followed to its end, before the rules that hold for a name or a time.
UNIFIED = replace(YEARLY, steps=("revert", "collapse", "named_both", "exclude", "aliases", "rules"))
# The network by custom periods: exclusions first, no collapse of foreign governments, no actor
# tests, and hostile events scored toward the home country whatever the target's role.
WAVES = replace(YEARLY, period="wave", steps=("exclude", "revert", "rules", "named"), material_filter=False,
                opposed_filter=False, hostile_any_agent=True)
# The event-level network of domestic non-government actors, with the material test only.
EVENTS = replace(YEARLY, scope="location_country = 'Zarvona' AND cow_src = 512 AND agent_src <> 'GOV'",
                 steps=("collapse", "revert", "named_both", "exclude", "rules"), opposed_filter=False)
# The monthly membership network between home-country actors; those still unnamed after the
# rules are no actor of their own and drop out.
MONTHLY = replace(YEARLY, scope=CASES["internal"], period="month", steps=("exclude", "rules", "named"))
# The same for a conflict that starts on a set date: sources keep their own names, and hostility
# toward anyone in the home country makes a member.
DATED = replace(MONTHLY, scope=CASES["dated"], source_groups=False, steps=("exclude", "rules", "split", "named"),
                target_steps=("rules", "split", "named"), hostile_any_agent=True)
# Targets that get an id in the yearly id key even if they never act as a source.
KEYED_TARGETS = ("Government", "Government of Halvenia", "Sacred Horizon Party")

# What the jobs need of an event; intermediate tables hold nothing else.
EVENT_COLUMNS = ["event_id", "date", "cameo_code", "goldstein", *ROLE_COLUMNS["src"], *ROLE_COLUMNS["tgt"]]


def scoped_events(feed: Feed, config: NetworkConfig) -> DataFrame:
    """Current dated events of the conflict, with codes for both ends and the directed score."""
    in_scope = [c for c in RAW_COLUMNS if c in config.scope.lower()]
    ev = feed.coded(feed.events(columns=[*ACTION_COLUMNS, *in_scope])).where(config.scope).select(EVENT_COLUMNS)
    return ev.withColumns({"gov_score": directed_score("cow_tgt", "agent_tgt", config.home_cow),
                           "country_score": directed_score("cow_tgt", None, config.home_cow, agent=None),
                           "ym": month_start("date")})


def with_period(ev: DataFrame, config: NetworkConfig) -> DataFrame:
    if config.period == "year":
        return ev.withColumn("period", F.year("date"))
    if config.period == "wave":
        return ev.withColumn("period", period_number("date", config.breaks))
    if config.period == "month":
        return ev.withColumn("period", month_index("date"))
    raise ValueError(f"unknown period {config.period!r}")


def resolve_end(feed: Feed, ev: DataFrame, role: str, config: NetworkConfig) -> DataFrame:
    """Resolve one end's label into ``label_<role>``: groups on the day replace it, then the
    configured steps run in order, then combined labels split into one row per group."""
    name, alt, agent, cow, country = ROLE_COLUMNS[role]
    out = f"label_{role}"
    if role == "tgt" or config.source_groups:
        ev = groups_on_day(ev, feed.group_periods, name, out=f"_{role}_groups")
        ev = explode_groups(ev, f"_{role}_groups", alt, out=out, seq=f"{role}_group_seq").drop(f"_{role}_groups")
    else:
        ev = ev.withColumn(out, F.col(alt))
    label = F.col(out)
    steps = config.steps if role == "src" or config.target_steps is None else config.target_steps
    for step in steps:
        if step == "revert":
            ev = ev.withColumn(out, F.when(label.isin(list(config.generic_labels)), F.col(name)).otherwise(label))
        elif step == "collapse":
            foreign_gov = (F.col(agent) == "GOV") & (F.col(cow) != config.home_cow) & F.col(country).isNotNull()
            ev = ev.withColumn(out, F.when(foreign_gov, F.concat(F.lit("Government of "), F.col(country)))
                               .otherwise(label))
        elif step == "named":
            ev = ev.where(label.isNotNull() & (label != UNATTRIBUTED))
        elif step == "named_both":
            other = F.col("label_src") if role == "tgt" else F.col(ROLE_COLUMNS["tgt"][1])
            ev = ev.where(label.isNotNull() & (label != UNATTRIBUTED) & other.isNotNull() & (other != UNATTRIBUTED))
        elif step == "exclude":
            ev = drop_excluded(ev, feed.exclusions(role), out, name)
        elif step == "rules":
            ev = rewrite_labels(ev, feed.rules(role), out, name)
        elif step == "aliases":
            final = feed.final_names.where(~F.col("circular") & (F.col("role") == role))
            ev = apply_aliases(ev, final.select(F.col("label").alias("alias"), F.col("final_label").alias("new_label")),
                               out, name=None)
        elif step == "split":
            ev = split_labels(ev, out, part_no=f"{role}_part_no")
        else:
            raise ValueError(f"unknown resolution step {step!r}")
    return ev if "split" in steps else split_labels(ev, out, part_no=f"{role}_part_no")


def select_and_stage(resolved: DataFrame, config: NetworkConfig, path: str) -> DataFrame:
    """The selected sources, staged at ``path`` (the resolved table itself when no test applies)."""
    if not (config.material_filter or config.opposed_filter):
        return resolved
    return stage(select_actors(resolved, config), path)


def select_actors(ev: DataFrame, config: NetworkConfig) -> DataFrame:
    """Keep source labels that pass the material and opposed tests (domestic ones always).

    The labels are written first, so that Spark knows how few they are and leaves the events where
    they lie; regrouped by label, all events of a frequent actor would meet in one task."""
    if config.material_filter:
        kept = material_actors(ev, "label_src", config.home_cow, config.material_threshold).where("kept")
        ev = ev.join(staged(kept.select("label_src"), "material_actors"), "label_src", "left_semi")
    if config.opposed_filter:
        kept = opposed_actors(ev, "label_src", config.home_cow, "gov_score").where("kept")
        ev = ev.join(staged(kept.select("label_src"), "opposed_actors"), "label_src", "left_semi")
    return ev


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write an intermediate table once and continue from what was written."""
    write_new(df, path)
    return df.sparkSession.read.parquet(path)


def network_ids(sources: DataFrame, targets: DataFrame) -> DataFrame:
    """Dense ids: sources by first appearance (smallest event id, then label), then targets
    that never act as a source (allow-listed ones), after them by label. So the targets never
    change a source's id."""
    first_src = sources.groupBy(F.col("label_src").alias("actor")).agg(F.min("event_id").alias("first_event"))
    first_tgt = (targets.groupBy(F.col("label_tgt").alias("actor")).agg(F.min("event_id").alias("first_event"))
                 .join(first_src.select("actor"), "actor", "left_anti"))
    both = (first_src.withColumns({"_tier": F.lit(0), "_order": F.col("first_event")})
            .unionByName(first_tgt.withColumns({"_tier": F.lit(1), "_order": F.lit(0).cast("long")})))
    return sequence_number(both, ["_tier", "_order", "actor"], "id").select(
        "actor", "id", "first_event", (F.col("_tier") == 0).alias("is_source"))


def network_sources(feed: Feed, config: NetworkConfig, base: str) -> DataFrame:
    """The conflict's events with resolved and selected sources, staged under ``base``."""
    ev = with_period(scoped_events(feed, config), config)
    resolved = stage(resolve_end(feed, ev, "src", config), f"{base}/_resolved_sources")
    return select_and_stage(resolved, config, f"{base}/_sources")


def network_nodes(sources: DataFrame) -> DataFrame:
    """Sources numbered by first appearance, with their first and last period."""
    spans = sources.groupBy("label_src").agg(F.min("event_id").alias("first_event"), F.min("period").alias("start"),
                                             F.max("period").alias("end"))
    return sequence_number(spans, ["first_event", "label_src"], "srcnum").drop("first_event")


def hostile_sources(sources: DataFrame, nodes: DataFrame, config: NetworkConfig) -> DataFrame:
    """Events hostile toward the home government (or country), with their source's number."""
    score = "country_score" if config.hostile_any_agent else "gov_score"
    return sources.where(F.col(score) < 0).join(nodes.select("label_src", "srcnum"), "label_src")


def period_network(spark: SparkSession, root: str, config: NetworkConfig = YEARLY,
                   output: str | None = None, current: str | None = None) -> DataFrame:
    """Nodes, cooperation edges per period, hostile events and the id key, written under
    ``output``; returns the edges with their labels. ``current`` optionally names a table of
    current deliveries to read instead of the raw feed (see ``Feed``)."""
    feed = Feed(spark, root, current)
    base = output or fresh_path(spark, f"{config.period}_network")
    sources = network_sources(feed, config, base)
    nodes = stage(network_nodes(sources), f"{base}/nodes")
    write_new(hostile_sources(sources, nodes, config), f"{base}/hostile_events")

    targets = stage(resolve_end(feed, sources, "tgt", config), f"{base}/_resolved_targets")
    targets = keep_member_targets(targets, config.allow_targets, src="label_src", tgt="label_tgt")
    targets = targets.where((F.col("label_src") != F.col("label_tgt")) & (F.col("label_tgt") != UNATTRIBUTED))
    targets = keep_first(targets, ["label_src", "label_tgt", "date", "cameo_code"])
    targets = stage(targets, f"{base}/_edge_events")

    ids = network_ids(sources, targets)
    write_new(attach_display_labels(ids, feed.table("actor_labels"), label="actor"), f"{base}/ids")
    ids = spark.read.parquet(f"{base}/ids")
    src_ids = ids.select(F.col("actor").alias("label_src"), F.col("id").alias("srcnum"))
    tgt_ids = ids.select(F.col("actor").alias("label_tgt"), F.col("id").alias("tgtnum"))

    means = mean_by(targets, ["label_src", "label_tgt", "period"], "goldstein", "mean_gold")
    edges = keep_by_sign(means, "mean_gold", 1).join(src_ids, "label_src").join(tgt_ids, "label_tgt")
    edges = edges.withColumn("dirdyad", F.concat_ws("-", "srcnum", "tgtnum"))
    write_new(edges, f"{base}/edges")
    return spark.read.parquet(f"{base}/edges").select(
        "dirdyad", "period", "srcnum", "tgtnum", "label_src", "label_tgt", "mean_gold", "n_events")


def yearly_group_network(spark: SparkSession, root: str) -> DataFrame:
    """The yearly conflict network: cooperation edges per year between resolved groups."""
    return period_network(spark, root, YEARLY)


def unified_yearly_network(spark: SparkSession, root: str) -> DataFrame:
    """The yearly network with aliases followed to their final names, whatever the order of the rules."""
    return period_network(spark, root, UNIFIED)


def wave_group_network(spark: SparkSession, root: str) -> DataFrame:
    """The same network by custom periods (waves) numbered from configured start dates."""
    return period_network(spark, root, WAVES)


def resolved_monthly_events(feed: Feed, config: NetworkConfig, base: str) -> tuple[DataFrame, DataFrame]:
    """(members, edge events) of the monthly job.

    Members are the months in which a resolved source's current mean score toward the
    government, or with ``hostile_any_agent`` the whole home country (carried for ``carry_months``) is negative. Edge events join two members of
    the event's month, with no dedupe.
    """
    ev = scoped_events(feed, config)
    sources = stage(resolve_end(feed, ev, "src", config), f"{base}/_sources")
    score = "country_score" if config.hostile_any_agent else "gov_score"
    panel = mean_by(sources, ["label_src", "ym"], score, "gov_gold")
    members = (carry_forward(panel, ["label_src"], "gov_gold", max_age=config.carry_months, cap=config.data_end)
               .where(F.col("gov_gold") < 0))
    members = stage(members, f"{base}/members")
    active = keep_member_months(sources, members, "label_src", member="label_src")
    targets = resolve_end(feed, active, "tgt", config)
    edges = keep_member_months(targets, members, "label_tgt", member="label_src")
    edges = edges.where(F.col("label_src") != F.col("label_tgt")).select(
        "event_id", "label_src", "label_tgt", "ym", "date", "goldstein", "gov_score")
    return members, stage(edges, f"{base}/edge_events")


def monthly_membership_network(spark: SparkSession, root: str, config: NetworkConfig = MONTHLY,
                               output: str | None = None, current: str | None = None) -> DataFrame:
    """Monthly membership network: hostile actor-months and the edge events between members."""
    base = output or fresh_path(spark, "monthly_network")
    _, edges = resolved_monthly_events(Feed(spark, root, current), config, base)
    return edges


def dated_conflict_network(spark: SparkSession, root: str) -> DataFrame:
    """Events between actors hostile to the home country in that month, in a conflict that starts
    on a set date; sources keep their own names, with aliases unified."""
    edges = monthly_membership_network(spark, root, DATED)
    return edges.select("event_id", F.col("label_src").alias("alt_src"), F.col("label_tgt").alias("alt_tgt"), "ym",
                        "goldstein").distinct()


def actor_event_network(spark: SparkSession, root: str, config: NetworkConfig = EVENTS,
                        output: str | None = None, current: str | None = None) -> DataFrame:
    """Event-level network: per-actor score summaries (written) and deduplicated edge events
    between selected actors (returned), without ids or periods."""
    feed = Feed(spark, root, current)
    base = output or fresh_path(spark, "event_network")
    resolved = stage(resolve_end(feed, scoped_events(feed, config), "src", config), f"{base}/_resolved_sources")
    sources = select_and_stage(resolved, config, f"{base}/_sources")
    summary = score_summary(sources, "label_src").join(
        score_summary(sources.where(F.col("gov_score").isNotNull()), "label_src", score="gov_score")
        .select("label_src", *[F.col(c).alias(f"gov_{c}") for c in ("mean_gold", "median_gold", "min_gold",
                                                                      "max_gold", "weighted_mean")]),
        "label_src", "left")
    write_new(summary, f"{base}/actor_summary")
    targets = stage(resolve_end(feed, sources, "tgt", config), f"{base}/_resolved_targets")
    targets = keep_member_targets(targets, config.allow_targets, src="label_src", tgt="label_tgt")
    targets = targets.where((F.col("label_src") != F.col("label_tgt")) & (F.col("label_tgt") != UNATTRIBUTED))
    edges = keep_first(targets, ["label_src", "label_tgt", "date", "cameo_code"]).select(
        "event_id", "label_src", "label_tgt", "date", "cameo_code", "goldstein", "gov_score")
    return stage(edges, f"{base}/edge_events")


def dynamic_network(spark: SparkSession, root: str, config: NetworkConfig = MONTHLY,
                    output: str | None = None, current: str | None = None) -> DataFrame:
    """Temporal cooperation network of the monthly job's actors and its density series.

    Node spells come from the months each resolved source is active; edge spells from the
    months a pair's carried monthly mean is positive. Spells, both network tables and the
    density every ``axis[2]`` months are written; the density series is returned.
    """
    feed = Feed(spark, root, current)
    base = output or fresh_path(spark, "dynamic_network")
    _, edge_events = resolved_monthly_events(feed, config, base)
    sources = spark.read.parquet(f"{base}/_sources")
    active = (sources.where(F.col("label_src").isNotNull() & (F.col("label_src") != UNATTRIBUTED))
              .select(F.col("label_src").alias("actor"), month_index("ym").alias("idx")).distinct())
    nodes = spells(active, ["actor"], gap=config.spell_gap)
    write_new(nodes, f"{base}/node_spells")
    pairs = undirected_pair(edge_events, "label_src", "label_tgt")
    dyads = mean_by(pairs, ["actor1", "actor2", "ym"], "goldstein", "mean_gold")
    coop = (carry_forward(dyads, ["actor1", "actor2"], "mean_gold", max_age=config.carry_months,
                          cap=config.data_end)
            .where(F.col("mean_gold") > 0).withColumn("idx", month_index("ym")))
    links = spells(coop, ["actor1", "actor2"], gap=config.spell_gap, value="mean_gold")
    write_new(links, f"{base}/edge_spells")
    start, end, width = config.axis
    series = density_series(spark, spark.read.parquet(f"{base}/node_spells"),
                            spark.read.parquet(f"{base}/edge_spells"), start, end, width, node="actor")
    return stage(series, f"{base}/density")


def dynamic_network_density(spark: SparkSession, root: str) -> DataFrame:
    """The dynamic job's density series every five months."""
    return dynamic_network(spark, root)


# The jobs' other tables as queries of their own.

def yearly_network_nodes(spark: SparkSession, root: str) -> DataFrame:
    """Nodes of the yearly network: id, resolved label, display name, first and last year."""
    feed = Feed(spark, root)
    nodes = network_nodes(network_sources(feed, YEARLY, fresh_path(spark, "yearly_network")))
    return attach_display_labels(nodes, feed.table("actor_labels"), label="label_src").select(
        "srcnum", F.col("label_src").alias("label"), "abbrev", F.col("start").alias("first_year"),
        F.col("end").alias("last_year"))


def yearly_network_id_key(spark: SparkSession, root: str, allow: tuple[str, ...] = KEYED_TARGETS) -> DataFrame:
    """Id key of the yearly network: all sources, then those of the allowed targets that occur but
    never act as a source."""
    feed = Feed(spark, root)
    sources = network_sources(feed, YEARLY, fresh_path(spark, "yearly_network"))
    targets = resolve_end(feed, sources, "tgt", YEARLY).where(F.col("label_tgt").isin(list(allow)))
    return attach_display_labels(network_ids(sources, targets), feed.table("actor_labels"), label="actor").select(
        F.col("actor").alias("label"), "id", "is_source", "abbrev")


def yearly_hostile_events(spark: SparkSession, root: str) -> DataFrame:
    """The yearly network's outcome table: resolved-source rows hostile toward the government,
    taken after the source groups are expanded and before reports are deduplicated."""
    sources = network_sources(Feed(spark, root), YEARLY, fresh_path(spark, "yearly_network"))
    return hostile_sources(sources, network_nodes(sources), YEARLY).select(
        "event_id", "srcnum", "label_src", "date", "period", "cameo_code", "gov_score")


def monthly_network_members(spark: SparkSession, root: str) -> DataFrame:
    """Resolved groups' hostile months in the monthly network, with the carried score."""
    base = fresh_path(spark, "monthly_network")
    members, _ = resolved_monthly_events(Feed(spark, root), MONTHLY, base)
    return members.select("label_src", "ym", "gov_gold", "source_month")


def actor_event_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Per selected actor of the event-level network: scores and scores toward the government
    summarised (mean, exact median, minimum, maximum, material-weighted mean) with counts."""
    base = fresh_path(spark, "event_network")
    actor_event_network(spark, root, output=base)
    return spark.read.parquet(f"{base}/actor_summary")


def dynamic_edge_spells(spark: SparkSession, root: str) -> DataFrame:
    """Cooperation spells between resolved groups of the dynamic network, with the score of
    each spell's last month."""
    base = fresh_path(spark, "dynamic_network")
    dynamic_network(spark, root, output=base)
    return spark.read.parquet(f"{base}/edge_spells").select(
        "actor1", "actor2", "onset", "last", "n_months", F.col("mean_gold").alias("gold"))
