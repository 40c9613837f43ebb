"""Boundary cases and properties of the operators, on small rows built here.

All actor, group and country names are invented for the tests.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tiegraph.operators import rules as rules_module
from tiegraph.operators.aliases import resolve_aliases
from tiegraph.operators.aggregates import exact_median, keep_by_sign, mean_by, score_summary
from tiegraph.operators.dedupe import keep_first, keep_first_attributed
from tiegraph.operators.filters import (keep_member_targets, material_actors, member_target_closure,
                                        opposed_actors)
from tiegraph.operators.graph import density_series, window_subgraph
from tiegraph.operators.memberships import (explode_groups, group_periods, groups_on_day, periods_by_year,
                                            prepare_memberships)
from tiegraph.operators.numbering import sequence_number
from tiegraph.operators.rules import apply_rules, drop_excluded, load_rules, rewrite_labels, split_labels

D = dt.date


def month(i: int) -> dt.date:
    """Month index i (1 = 1995-01) as its first day."""
    return D(1995 + (i - 1) // 12, (i - 1) % 12 + 1, 1)


def _memberships(spark, rows):
    return spark.createDataFrame(
        [(n, None, a, "Individual", g, s, e, None) for n, (a, g, s, e) in enumerate(rows, 1)],
        "line_no bigint, location string, actor string, actor_type string, affiliation string, "
        "start_date string, end_date string, aliases string")


def test_groups_on_day_inclusive_bounds(spark):
    members = prepare_memberships(_memberships(spark, [
        ("Person P", "G1", "beginning of time", "1999-12-31"),
        ("Person P", "G2", "1999-01-01", "2001-12-31"),
        ("Person P", "G3", "2001-01-01", "end of time"),
        ("Person P", "G9", "unknown", "2005-00-00"),
        ("person p", "G4", "beginning of time", "end of time"),
    ]))
    ev = spark.createDataFrame([(1, "Person P", D(1999, 12, 31)), (2, "Person P", D(2000, 1, 1)),
                                (3, "Person P", D(2001, 1, 1)), (4, "Nobody", D(2001, 1, 1)),
                                (5, "Person P", D(1990, 1, 1))], "event_id int, name string, date date")
    got = {r.event_id: r.groups for r in groups_on_day(ev, periods_by_year(group_periods(members)), "name").collect()}
    assert got == {1: ["G1", "G2"], 2: ["G2"], 3: ["G2", "G3"], 4: [], 5: []}


def test_group_periods_split_and_merge(spark):
    members = prepare_memberships(_memberships(spark, [
        ("Person R", "G1", "2000-01-01", "2000-06-30"), ("Person R", "G1", "2000-07-01", "2001-02-03"),
        ("Person R", "G2", "2000-03-01", "2000-03-01"), ("Person R", "G3", "2005-01-01", "2004-01-01"),
        ("Person R", "G4", "2001-02-05", "2001-02-05"), ("Person S", None, "2000-01-01", "2000-01-02")]))
    got = sorted((r.actor, r.from_date, r.to_date, r.groups) for r in group_periods(members).collect())
    assert got == [
        ("Person R", D(2000, 1, 1), D(2000, 2, 29), ["G1"]), ("Person R", D(2000, 3, 1), D(2000, 3, 1), ["G1", "G2"]),
        ("Person R", D(2000, 3, 2), D(2001, 2, 3), ["G1"]), ("Person R", D(2001, 2, 5), D(2001, 2, 5), ["G4"]),
        ("Person S", D(2000, 1, 1), D(2000, 1, 2), [None])]
    assert group_periods(members.limit(0)).count() == 0


def test_more_than_twenty_memberships_and_dictionary_order(spark):
    rows = [("Person Q", f"G{k}", "2000-01-01", "2000-12-31") for k in range(25, 0, -1)]
    rows += [("Person Q", "X", "2000-01-01", "2000-12-31"), ("Person Q", "NATO", "2000-01-01", "2000-12-31"),
             ("Person Q", "X", "2000-01-01", "2000-12-31")]
    members = prepare_memberships(_memberships(spark, rows))
    ev = spark.createDataFrame([(1, "Person Q", D(2000, 6, 1))], "event_id int, name string, date date")
    groups = groups_on_day(ev, periods_by_year(group_periods(members)), "name").first().groups
    assert groups == [f"G{k}" for k in range(25, 0, -1)] + ["X", "NATO", "X"]


def test_explode_groups(spark):
    ev = spark.createDataFrame([(1, "Lab", ["A", "B"], 2.0), (2, "Solo", [], -1.0), (3, "Gap", [None], 0.5)],
                               "event_id int, alt string, groups array<string>, gold double")
    got = sorted((r.event_id, r.seq, r.label, r.gold) for r in explode_groups(ev, "groups", "alt").collect())
    assert got == [(1, 1, "A", 2.0), (1, 2, "B", 2.0), (2, 1, "Solo", -1.0), (3, 1, "Gap", 0.5)]


def _rules(spark, rows):
    """A source rule list from (match_label, match_name, date_from, date_to, new_label) rows."""
    table = spark.createDataFrame(
        [(i, "src", *r) for i, r in enumerate(rows, 1)],
        "rule_seq int, role string, match_label string, match_name string, date_from date, date_to date, "
        "new_label string")
    return load_rules(table, "src")


def test_rule_chain_order(spark):
    ev = spark.createDataFrame([("A", "raw", D(2000, 1, 1))], "label string, name string, day date")

    def run(rules):
        return ev.select(apply_rules(F.col("label"), F.col("name"), F.col("day"), _rules(spark, rules))).first()[0]

    assert run([("A", None, None, None, "B"), ("B", None, None, None, "C")]) == "C"
    assert run([("B", None, None, None, "C"), ("A", None, None, None, "B")]) == "B"
    # Overlapping rules: matching the label, the first wins; matching the raw name, the last.
    assert run([("A", None, None, None, "X"), ("A", None, None, None, "Y")]) == "X"
    assert run([(None, "raw", None, None, "X"), (None, "raw", None, None, "Y")]) == "Y"
    # Inclusive dates; a rule outside its range does not fire.
    assert run([("A", None, D(2000, 1, 1), D(2000, 1, 1), "Z")]) == "Z"
    assert run([("A", None, D(2000, 1, 2), None, "Z")]) == "A"


def test_rule_plan_stays_small(spark):
    ev = spark.createDataFrame([("A", "raw", D(2000, 1, 1))], "label string, name string, day date")
    rules = _rules(spark, [(f"L{i}", None, None, None, f"L{i + 1}") for i in range(200)])
    out = ev.withColumn("label", apply_rules(F.col("label"), F.col("name"), F.col("day"), rules)).where(
        F.col("label") != "L0")
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        out.explain(extended=True)
    plan = text.getvalue().split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert plan.count("CASE WHEN") <= 4
    assert out.count() == 1


def test_split_labels_keeps_empty_parts(spark):
    df = spark.createDataFrame([(1, "A; B"), (2, "A;B"), (3, "; "), (4, None)], "event_id int, label string")
    got = sorted((r.event_id, r.part_no, r.label) for r in split_labels(df).collect())
    assert got == [(1, 1, "A"), (1, 2, "B"), (2, 1, "A;B"), (3, 1, ""), (3, 2, ""), (4, 1, None)]


def test_material_and_opposed_filters(spark):
    ev = spark.createDataFrame(
        [("Foreign A", 20, -5.0, None), ("Foreign A", 20, 5.0, None), ("Foreign B", 20, -5.5, None),
         ("Home C", 10, 1.0, None), ("Foreign D", 20, 1.0, 2.0), ("Foreign D", 20, 1.0, -3.0),
         ("Foreign D", 20, 1.0, -4.0), ("Foreign E", 20, 1.0, None)],
        "label string, cow_src int, goldstein double, gov double")
    kept = {r.label: r.kept for r in material_actors(ev, "label", 10).collect()}
    assert kept == {"Foreign A": False, "Foreign B": True, "Home C": True, "Foreign D": False, "Foreign E": False}
    opp = {r.label: (r.kept, r.med_gov) for r in opposed_actors(ev, "label", 10, "gov").collect()}
    assert opp["Foreign D"] == (True, -3.0)
    assert opp["Foreign E"] == (False, None)
    assert opp["Home C"] == (True, None)


def test_exact_median_matches_numpy(spark):
    rng = random.Random(7)
    rows = [(k, float(rng.choice([-10, -6.5, -5, -1, 0, 0.5, 3, 7]))) for k in range(6) for _ in range(rng.randint(1, 40))]
    rows += [(9, None)]
    df = spark.createDataFrame(rows, "k int, v double")
    got = {r.k: r.median for r in exact_median(df, ["k"], "v").collect()}
    for k in range(6):
        assert got[k] == pytest.approx(float(np.median([v for kk, v in rows if kk == k])))
    assert got.get(9) is None


def test_score_summary_counts_and_weights(spark):
    df = spark.createDataFrame([("A", -6.0), ("A", -5.0), ("A", -1.0), ("A", 0.0)], "a string, goldstein double")
    r = score_summary(df, "a").first()
    assert (r.n_material, r.n_verbal) == (1, 1)
    assert r.weighted_mean == pytest.approx((-18 - 5 - 1 + 0) / 4)
    assert r.median_gold == pytest.approx(-3.0)


def test_one_pass_member_targets(spark):
    ev = spark.createDataFrame([(1, "A", "B"), (2, "B", "C")], "event_id int, alt_src string, alt_tgt string")
    assert [r.event_id for r in keep_member_targets(ev).collect()] == [1]


def _closure_by_hand(events, allow):
    kept = list(events)
    rounds = 0
    while True:
        sources = {s for _, s, _ in kept if s is not None}
        nxt = [e for e in kept if e[2] in allow or e[2] in sources]
        if len(nxt) == len(kept):
            return sorted(e[0] for e in kept), rounds
        kept, rounds = nxt, rounds + 1


def test_member_target_closure_matches_iteration(spark):
    rng = random.Random(3)
    actors = [f"Actor {i}" for i in range(12)] + [None]
    events = [(i, rng.choice(actors), rng.choice(actors + ["Government"])) for i in range(60)]
    df = spark.createDataFrame(events, "event_id int, alt_src string, alt_tgt string")
    kept, rounds = member_target_closure(df, ["Government"])
    assert (sorted(r.event_id for r in kept.collect()), rounds) == _closure_by_hand(events, {"Government"})


def test_cooperation_edge_sign(spark):
    df = spark.createDataFrame([("A", "B", 2000, 4.0), ("A", "B", 2000, -4.0), ("A", "C", 2000, 4.0),
                                ("A", "C", 2000, -3.0)], "s string, t string, y int, g double")
    edges = keep_by_sign(mean_by(df, ["s", "t", "y"], "g", "mean_gold"), "mean_gold", 1)
    assert [(r.t, r.mean_gold) for r in edges.collect()] == [("C", 0.5)]


def test_keep_first_and_attributed(spark):
    df = spark.createDataFrame(
        [(1, "A", "B"), (2, "A", "B"), (3, "Unattributed", "B"), (4, "Unattributed", "B"), (5, None, "B"),
         (6, None, "B")], "event_id int, alt_src string, alt_tgt string")
    assert sorted(r.event_id for r in keep_first(df, ["alt_src", "alt_tgt"]).collect()) == [1, 3, 5]
    assert sorted(r.event_id for r in keep_first_attributed(df, ["alt_src", "alt_tgt"]).collect()) == [1, 3, 4, 5]
    once = keep_first(df, ["alt_src", "alt_tgt"])
    assert sorted(once.collect()) == sorted(keep_first(once, ["alt_src", "alt_tgt"]).collect())


def test_density_and_slices(spark):
    nodes = spark.createDataFrame([(a, 1, 10) for a in "ABCD"] + [("E", 200, 200)],
                                  "alt_src string, onset int, last int")
    edges = spark.createDataFrame([("A", "B", 1, 10), ("A", "C", 1, 10), ("B", "D", 1, 10), ("A", "E", 1, 300)],
                                  "actor1 string, actor2 string, onset int, last int")
    series = {r.slice: r for r in density_series(spark, nodes, edges).collect()}
    assert len(series) == 47 and series[46].lo == 230 and series[46].hi == 235
    assert series[0].density == pytest.approx(0.5) and series[0].n_nodes == 4
    assert series[40].n_nodes == 1 and series[40].density is None
    assert series[10].n_nodes == 0 and series[10].n_edges == 0
    sub = {(r.kind, r.actor1, r.actor2) for r in window_subgraph(nodes, edges, 5, 8).collect()}
    assert ("edge", "A", "B") in sub and ("node", "E", None) not in sub


def test_sequence_number_is_dense_under_repartitioning(spark):
    rng = random.Random(11)
    rows = [(i, D(2000, 1, 1) + dt.timedelta(days=rng.randint(0, 40))) for i in range(500)]
    df = spark.createDataFrame(rows, "event_id long, day date")
    want = {eid: n for n, (eid, _) in enumerate(sorted(rows, key=lambda r: (r[1], r[0])), 1)}
    for parts in (1, 3, 8):
        got = {r.event_id: r.seq for r in sequence_number(df.repartition(parts), ["day", "event_id"], "seq",
                                                          partitions=parts).collect()}
        assert got == want


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_sequence_number_of_many_wide_rows(spark, reuse):
    kept = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        df = spark.range(300_000).select(F.xxhash64("id").alias("key"), F.rand(3).alias("extra"), F.lit("x").alias("more"))
        numbered = sequence_number(df, ["key"], "seq", partitions=7)
        assert numbered.agg(F.countDistinct("seq"), F.min("seq"), F.max("seq")).first()[:] == (300_000, 1, 300_000)
    finally:
        spark.conf.set("spark.sql.exchange.reuse", kept)


def test_many_rules(spark):
    rules = _rules(spark, [(f"L{i}", None, None, None, f"L{i + 1}") for i in range(10_500)])
    ev = spark.createDataFrame([("L10000", "x", D(2000, 1, 1)), ("other", "x", D(2000, 1, 1))],
                               "label string, name string, day date")
    got = ev.select(apply_rules(F.col("label"), F.col("name"), F.col("day"), rules).alias("label")).collect()
    assert [r.label for r in got] == ["L10500", "other"]


def test_long_rule_lists_give_the_same_labels(spark, monkeypatch):
    """Rules joined as a table against the fold over the same rules."""
    rng = random.Random(9)
    labels, names = ["A", "B", "C", "D", None], ["p", "q", None]
    days = [D(2000 + i, 6, 15) for i in range(4)]

    def some(values):
        return rng.choice([*values, None])

    rules = [(some("ABCD"), some("pq"), some(days), some(days), rng.choice("ABCDE")) for _ in range(60)]
    rules = [r for r in rules if r[0] or r[1] or rng.random() < 0.2]
    rows = [(i, rng.choice(labels), rng.choice(names), some(days)) for i in range(300)]
    ev = spark.createDataFrame(rows, "event_id int, label string, name string, date date")
    got = []
    for limit in (1000, 3):
        monkeypatch.setattr(rules_module, "MAX_LISTED", limit)
        listed = _rules(spark, rules)
        assert (listed.array is None) == (limit == 3)
        exclusions = _rules(spark, [r for r in rules if r[2] and r[3]])
        got.append((sorted(map(repr, rewrite_labels(ev, listed, "label", "name").collect())),
                    sorted(map(repr, drop_excluded(ev, exclusions, "label", "name").collect()))))
    assert got[0] == got[1] and 0 < len(got[0][1]) < len(rows)


def test_alias_chains_and_circles(spark):
    chain = [("src", f"n{i}", f"n{i + 1}") for i in range(37)]
    others = [("tgt", "n3", "end"), ("src", "a", "b"), ("src", "b", "a"), ("src", "into", "a"), ("src", "self", "self"),
              ("src", "twin", "n30")]
    table = spark.createDataFrame(chain + others, "role string, label string, new_label string")
    got = {(r.role, r.label): (r.final_label, r.n_steps, r.circular) for r in resolve_aliases(table, ["role"]).collect()}
    want = {("src", f"n{i}"): ("n37", 37 - i, False) for i in range(37)}
    want |= {("tgt", "n3"): ("end", 1, False), ("src", "twin"): ("n37", 8, False)}
    want |= {("src", label): (None, None, True) for label in ("a", "b", "into")}
    assert got == want
    assert resolve_aliases(table.limit(0)).count() == 0


def test_aliases_prefer_raw_name(spark):
    from tiegraph.operators.aliases import apply_aliases
    ev = spark.createDataFrame([(1, "Old Spelling", "Person X"), (2, "Old Spelling", "Someone"),
                                (3, "Other", "Nobody")], "event_id int, label string, source_name string")
    aliases = spark.createDataFrame([("Old Spelling", "New Group"), ("Person X", "Faction Y")],
                                    "alias string, new_label string")
    got = sorted((r.event_id, r.label) for r in apply_aliases(ev, aliases).collect())
    assert got == [(1, "Faction Y"), (2, "New Group"), (3, "Other")]


def test_country_crosswalk_with_overrides(spark):
    from tiegraph.operators.coding import convert_country_codes
    walk = spark.createDataFrame([("Northland", "NTH", 10), ("Southland", "STH", 20)],
                                 "country string, iso string, cow int")
    df = spark.createDataFrame([("Northland",), ("Southland",), ("Eastland",)], "loc string")
    got = dict(convert_country_codes(df, walk, "loc", "country", "iso", "iso3",
                                     overrides={"Southland": "SOU", "Eastland": "EST"}).collect())
    assert got == {"Northland": "NTH", "Southland": "SOU", "Eastland": "EST"}


def test_last_bracket_pick(spark):
    from tiegraph.functions import specific_name
    df = spark.createDataFrame([("A (B) (C)",), ("A (B (C))",), ("A",), (None,)], "n string")
    assert [r[0] for r in df.select(specific_name("n", pick="last")).collect()] == ["C", "C", "A", None]
