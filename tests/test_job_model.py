"""The network jobs against a plain Python model of the same steps.

The model (``tests.models``) runs every step with Python loops: current deliveries, coding,
scope, groups on the day, generic labels, foreign governments, unnamed ends, exclusions,
rules, combined labels, the actor tests, ids, member targets, dedupe, carried monthly scores
and the edges.
"""

from __future__ import annotations

import datetime as dt
import statistics
import tempfile

import pytest

from tests.models import HOME, HOME_COW, coded_events, context
from tiegraph.plans import jobs
from tiegraph.plans.cases import CASES


def period_of(config, day):
    if config.period == "year":
        return day.year
    return sum(1 for b in config.breaks if b <= day)


def selected_sources(root, config):
    """Scope, source resolution and the actor tests of a preset, as rows."""
    current, agent, cow, resolve = context(root)
    events = []
    for ev in coded_events(current, agent, cow):
        domestic = ev["cow_src"] == HOME_COW and ev["agent_src"] != "GOV"
        foreign = ev["cow_src"] != HOME_COW and ev["agent_src"] in ("REB", "GOV", "OPP")
        in_scope = domestic or (foreign and config.scope == CASES["home"])
        if ev["location_country"] == HOME and in_scope:
            ev["country_score"] = ev["goldstein"] if ev["cow_tgt"] == HOME_COW else None
            events.append(ev)
    src = resolve(events, "src", config.steps)

    def keep_labels(rowset, test):
        by = {}
        for r in rowset:
            by.setdefault(r["label_src"], []).append(r)
        kept = {k for k, rs in by.items() if test(rs)}
        return [r for r in rowset if r["label_src"] in kept]

    def material(rs):
        scores = [r["goldstein"] for r in rs if r["goldstein"] is not None]
        return any(r["cow_src"] == HOME_COW for r in rs) or (scores and (min(scores) < -5 or max(scores) > 5))

    def opposed(rs):
        scores = [r["gov_score"] for r in rs if r["gov_score"] is not None]
        return any(r["cow_src"] == HOME_COW for r in rs) or (scores and statistics.median(scores) < 0)

    if config.material_filter:
        src = keep_labels(src, material)
    if config.opposed_filter:
        src = keep_labels(src, opposed)
    return src, resolve


def deduplicated_targets(src, resolve, config):
    tgt = resolve(src, "tgt", config.steps)
    sources_now = {r["label_src"] for r in tgt if r["label_src"] is not None}
    tgt = [r for r in tgt if r["label_tgt"] in sources_now or r["label_tgt"] in config.allow_targets]
    tgt = [r for r in tgt if r["label_src"] != r["label_tgt"] and r["label_tgt"] != "Unattributed"
           and r["label_tgt"] is not None]
    firsts = {}
    for r in tgt:
        k = (r["label_src"], r["label_tgt"], r["date"], r["cameo_code"])
        if k not in firsts or r["event_id"] < firsts[k]["event_id"]:
            firsts[k] = r
    return list(firsts.values())


def period_model(root, config):
    src, resolve = selected_sources(root, config)
    firsts = deduplicated_targets(src, resolve, config)
    first_src, first_tgt = {}, {}
    for r in src:
        first_src[r["label_src"]] = min(first_src.get(r["label_src"], r["event_id"]), r["event_id"])
    for r in firsts:
        first_tgt[r["label_tgt"]] = min(first_tgt.get(r["label_tgt"], r["event_id"]), r["event_id"])
    order = sorted((0, f, a) for a, f in first_src.items()) + sorted(
        (1, 0, a) for a in first_tgt if a not in first_src)
    ids = {a: i for i, (_, _, a) in enumerate(order, 1)}
    groups = {}
    for r in firsts:
        key = (ids[r["label_src"]], ids[r["label_tgt"]], period_of(config, r["date"]))
        groups.setdefault(key, []).append(r["goldstein"])
    edges = set()
    for (s, t, y), scores in groups.items():
        vals = [v for v in scores if v is not None]
        if vals and sum(vals) / len(vals) > 0:
            edges.add((s, t, y, round(sum(vals) / len(vals), 6), len(scores)))
    nodes = {}
    for r in src:
        y = period_of(config, r["date"])
        lo, hi = nodes.get(ids[r["label_src"]], (y, y))
        nodes[ids[r["label_src"]]] = (min(lo, y), max(hi, y))
    score = "country_score" if config.hostile_any_agent else "gov_score"
    hostile = sorted((r["event_id"], r["label_src"]) for r in src if r[score] is not None and r[score] < 0)
    return ids, edges, nodes, hostile


@pytest.mark.parametrize("preset", ["YEARLY", "WAVES"])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_period_job_matches_model(spark, small_dir, odd_dir, which, preset):
    root = small_dir if which == "small" else odd_dir
    config = getattr(jobs, preset)
    base = tempfile.mkdtemp(prefix="model-") + "/network"
    edges = jobs.period_network(spark, root, config, output=base)
    want_ids, want_edges, want_nodes, want_hostile = period_model(root, config)
    got_ids = {r.actor: r.id for r in spark.read.parquet(f"{base}/ids").collect()}
    assert got_ids == want_ids
    got_edges = {(r.srcnum, r.tgtnum, r.period, round(r.mean_gold, 6), r.n_events) for r in edges.collect()}
    assert got_edges == want_edges
    got_nodes = {r.srcnum: (r.start, r.end) for r in spark.read.parquet(f"{base}/nodes").collect()}
    assert got_nodes == want_nodes
    got_hostile = sorted((r.event_id, r.label_src) for r in spark.read.parquet(f"{base}/hostile_events").collect())
    assert got_hostile == want_hostile


@pytest.mark.parametrize("which", ["small", "odd"])
def test_event_job_matches_model(spark, small_dir, odd_dir, which):
    root = small_dir if which == "small" else odd_dir
    edges = jobs.actor_event_network(spark, root, output=tempfile.mkdtemp(prefix="model-") + "/events")
    src, resolve = selected_sources(root, jobs.EVENTS)
    rows = deduplicated_targets(src, resolve, jobs.EVENTS)
    want = sorted((r["event_id"], r["label_src"], r["label_tgt"]) for r in rows)
    got = sorted((r.event_id, r.label_src, r.label_tgt) for r in edges.collect())
    assert got == want


def months_between(a: dt.date, b: dt.date) -> int:
    return (b.year - a.year) * 12 + b.month - a.month


def in_monthly_scope(ev, config):
    if ev["cow_src"] != HOME_COW or ev["agent_src"] in ("BUS", "GOV"):
        return False
    if config is jobs.DATED:
        return ev["cow_tgt"] in (512, 566) and ev["date"] > dt.date(2003, 3, 31)
    return ev["cow_tgt"] == HOME_COW


def monthly_parts(root, config=jobs.MONTHLY):
    """The monthly job's resolved sources and its edge events, as rows."""
    current, agent, cow, resolve = context(root)
    events = [ev for ev in coded_events(current, agent, cow) if in_monthly_scope(ev, config)]
    for ev in events:
        ev["ym"] = ev["date"].replace(day=1)
        if config.hostile_any_agent:
            ev["gov_score"] = ev["goldstein"] if ev["cow_tgt"] == HOME_COW else None
    src = resolve(events, "src", config.steps, config.source_groups)
    panel = {}
    for r in src:
        panel.setdefault(r["label_src"], {}).setdefault(r["ym"], []).append(r["gov_score"])
    cap = jobs.MONTHLY.data_end
    members = set()
    for label, months in panel.items():
        scores = {m: [v for v in vs if v is not None] for m, vs in months.items()}
        seen = sorted((m, sum(v) / len(v)) for m, v in scores.items() if v)
        for i, (m, score) in enumerate(seen):
            nxt = seen[i + 1][0] if i + 1 < len(seen) else None
            month = m
            while month <= cap and months_between(m, month) <= 24 and (nxt is None or month < nxt):
                if score < 0:
                    members.add((label, month))
                month = (month.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    active = [r for r in src if r["label_src"] is not None and (r["label_src"], r["ym"]) in members]
    tgt = resolve(active, "tgt", config.target_steps or config.steps)
    kept = [r for r in tgt if r["label_tgt"] is not None and (r["label_tgt"], r["ym"]) in members
            and r["label_src"] != r["label_tgt"]]
    return src, kept


def monthly_model(root):
    _, kept = monthly_parts(root)
    return sorted((r["event_id"], r["label_src"], r["label_tgt"], r["ym"]) for r in kept)


def month_number(d: dt.date) -> int:
    return (d.year - 1995) * 12 + d.month


def next_month(d: dt.date) -> dt.date:
    return (d.replace(day=28) + dt.timedelta(days=4)).replace(day=1)


def runs(months, gap=24):
    """Spells over sorted month numbers: a step of more than ``gap`` starts a new one."""
    out = []
    for m in sorted(months):
        if out and m - out[-1][1] <= gap:
            out[-1][1] = m
        else:
            out.append([m, m])
    return out


def dynamic_model(root):
    src, kept = monthly_parts(root)
    node_months = {}
    for r in src:
        if r["label_src"] is not None and r["label_src"] != "Unattributed":
            node_months.setdefault(r["label_src"], set()).add(month_number(r["ym"]))
    node_spells = {a: runs(ms) for a, ms in node_months.items()}
    dyads = {}
    for r in kept:
        pair = tuple(sorted([r["label_src"], r["label_tgt"]]))
        dyads.setdefault(pair, {}).setdefault(r["ym"], []).append(r["goldstein"])
    cap = jobs.MONTHLY.data_end
    edge_spells = {}
    for pair, months in dyads.items():
        scored = {m: [x for x in vs if x is not None] for m, vs in months.items()}
        seen = sorted((m, sum(v) / len(v)) for m, v in scored.items() if v)
        coop = set()
        for i, (m, score) in enumerate(seen):
            nxt = seen[i + 1][0] if i + 1 < len(seen) else None
            month = m
            while month <= cap and months_between(m, month) <= 24 and (nxt is None or month < nxt):
                if score > 0:
                    coop.add(month_number(month))
                month = next_month(month)
        if coop:
            edge_spells[pair] = runs(coop)
    series = []
    for s in range(47):
        lo, hi = 5 * s, 5 * s + 5
        nodes = {a for a, sp in node_spells.items() if any(on < hi and last >= lo for on, last in sp)}
        edges = {p for p, sp in edge_spells.items()
                 if any(on < hi and last >= lo for on, last in sp) and p[0] in nodes and p[1] in nodes}
        n, e = len(nodes), len(edges)
        series.append((s, n, e, round(e / (n * (n - 1) / 2), 6) if n >= 2 else None))
    return series


@pytest.mark.parametrize("which", ["mid", "odd"])
def test_dynamic_job_matches_model(spark, mid_dir, odd_dir, which):
    root = mid_dir if which == "mid" else odd_dir
    series = jobs.dynamic_network(spark, root, output=tempfile.mkdtemp(prefix="model-") + "/dynamic")
    got = sorted((r.slice, r.n_nodes, r.n_edges, None if r.density is None else round(r.density, 6))
                 for r in series.collect())
    want = dynamic_model(root)
    assert got == want
    assert any(e > 0 for _, _, e, _ in want) or which == "odd"


@pytest.mark.parametrize("which", ["mid", "odd"])
def test_monthly_job_matches_model(spark, mid_dir, odd_dir, which):
    root = mid_dir if which == "mid" else odd_dir
    base = tempfile.mkdtemp(prefix="model-") + "/monthly"
    edges = jobs.monthly_membership_network(spark, root, output=base)
    got = sorted((r.event_id, r.label_src, r.label_tgt, r.ym) for r in edges.collect())
    assert got == monthly_model(root)


@pytest.mark.parametrize("which", ["mid", "odd"])
def test_dated_job_matches_model(spark, mid_dir, odd_dir, which):
    root = mid_dir if which == "mid" else odd_dir
    got = sorted((r.event_id, r.alt_src, r.alt_tgt, r.ym) for r in jobs.dated_conflict_network(spark, root).collect())
    _, kept = monthly_parts(root, jobs.DATED)
    assert got == sorted({(r["event_id"], r["label_src"], r["label_tgt"], r["ym"]) for r in kept})


def test_id_key_numbers_sources_first(spark, mid_dir):
    nodes = {(r.label, r.srcnum) for r in jobs.yearly_network_nodes(spark, mid_dir).collect()}
    key = jobs.yearly_network_id_key(spark, mid_dir).collect()
    assert {(r.label, r.id) for r in key if r.is_source} == nodes
    others = [r.label for r in sorted(key, key=lambda r: r.id) if not r.is_source]
    assert others == sorted(others) and set(others) <= set(jobs.KEYED_TARGETS)
    assert sorted(r.id for r in key) == list(range(1, len(key) + 1))
