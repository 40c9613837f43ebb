"""Ordered, dated label rules and actor exclusions, held as data.

A rule list is applied with one ``aggregate`` fold over an array literal, so the plan
stays the same size however many rules there are, and each rule sees the previous result.
The fold runs only on rows whose label or raw name some rule names: a rule can fire first
only on such a row, so every other row keeps its label after a hash-set test.

A list of more than ``MAX_LISTED`` rules stays a table and is joined instead, with the same result.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiegraph.session import staged

MAX_LISTED = 20_000
_RULE_FIELDS = ["match_label", "match_name", "date_from", "date_to"]


def _rule_literal(rows: list, fields: list[str]) -> Column:
    """The rules as one constant; a struct literal for each would swell the plan."""
    rules = [{f: None if r[f] is None else str(r[f]) for f in fields} for r in rows]
    kinds = ", ".join(f"{f}: {'date' if f.startswith('date_') else 'string'}" for f in fields)
    return F.from_json(F.lit(json.dumps(rules)), f"array<struct<{kinds}>>", {"dateFormat": "yyyy-MM-dd"})


@dataclass(frozen=True)
class RuleList:
    """The rules of one role in order: the table, and unless it is too long the array literal the
    fold runs over, with the label and raw-name values the rules match on."""

    table: DataFrame
    array: Column | None
    labels: tuple[str, ...]
    names: tuple[str, ...]
    matches_any: bool

    def may_match(self, label: Column, name: Column) -> Column:
        """False only where no rule can fire: neither the label nor the raw name is named by
        a rule, and no rule leaves both open."""
        if self.matches_any:
            return F.lit(True)
        cond = F.lit(False)
        if self.labels:
            cond = cond | label.isin(list(self.labels))
        if self.names:
            cond = cond | name.isin(list(self.names))
        return F.coalesce(cond, F.lit(False))


def load_rules(rules: DataFrame, role: str, seq: str = "rule_seq", with_result: bool = True) -> RuleList:
    """The rules of one role, ordered by ``seq``."""
    fields = _RULE_FIELDS + (["new_label"] if with_result else [])
    table = rules.where(F.col("role") == role).select(F.col(seq).cast("long").alias("seq"), *fields)
    rows = table.orderBy("seq").limit(MAX_LISTED + 1).collect()
    if len(rows) > MAX_LISTED:
        return RuleList(table, None, (), (), True)
    return RuleList(
        table, _rule_literal(rows, fields),
        tuple(sorted({r["match_label"] for r in rows if r["match_label"] is not None})),
        tuple(sorted({r["match_name"] for r in rows if r["match_name"] is not None})),
        any(r["match_label"] is None and r["match_name"] is None for r in rows))


def _matches(rule: Column, label: Column, name: Column, day: Column) -> Column:
    cond = ((rule["match_label"].isNull() | (rule["match_label"] == label))
            & (rule["match_name"].isNull() | (rule["match_name"] == name))
            & (rule["date_from"].isNull() | (day >= rule["date_from"]))
            & (rule["date_to"].isNull() | (day <= rule["date_to"])))
    return F.coalesce(cond, F.lit(False))


def apply_rules(label: Column, name: Column, day: Column, rules: RuleList | Column) -> Column:
    """Fold the rules over the label: a matching rule sets the label to its new label."""
    array = rules.array if isinstance(rules, RuleList) else rules
    folded = F.aggregate(array, label, lambda acc, r: F.when(_matches(r, acc, name, day), r["new_label"])
                         .otherwise(acc))
    if isinstance(rules, RuleList):
        return F.when(rules.may_match(label, name), folded).otherwise(label)
    return folded


def excluded(label: Column, name: Column, day: Column, exclusions: RuleList | Column) -> Column:
    """True when any exclusion matches the label, raw name and day."""
    array = exclusions.array if isinstance(exclusions, RuleList) else exclusions
    hit = F.exists(array, lambda r: _matches(r, label, name, day))
    if isinstance(exclusions, RuleList):
        return exclusions.may_match(label, name) & hit
    return hit


def rewrite_labels(df: DataFrame, rules: RuleList, label: str, name: str, day: str = "date") -> DataFrame:
    """Apply the rules in order to the column ``label``; each rule sees the result of those before."""
    if rules.array is not None:
        return df.withColumn(label, apply_rules(F.col(label), F.col(name), F.col(day), rules))
    keys = staged(df.select(F.col(label).alias("start"), F.col(name).alias("name"), F.col(day).alias("day")).distinct(),
                  "rule_keys")
    state = keys.select("*", F.col("start").alias("label"), F.lit(None).cast("long").alias("seq"))
    # A rule that matches everything hides all earlier ones, so only the last of a day counts.
    general = _general_hits(keys, rules.table).groupBy("day").agg(F.max_by(F.struct("new_label", "seq"), "seq").alias("hit"))
    general = staged(general, "general_rules")
    if not general.isEmpty():
        state = state.join(general, state["day"].eqNullSafe(general["day"]), "left").select(
            "start", "name", state["day"], F.coalesce("hit.new_label", "label").alias("label"), F.col("hit.seq").alias("seq"))
    moved, fired = staged(state, "ruled_labels"), []
    while not moved.isEmpty():
        fired.append(moved)
        hits = _keyed_hits(moved, rules.table).where(F.col("after").isNull() | (F.col("seq") > F.col("after")))
        first = hits.groupBy("start", "name", "day").agg(F.min_by(F.struct("new_label", "seq"), "seq").alias("hit"))
        moved = staged(first.select("start", "name", "day", F.col("hit.new_label").alias("label"), "hit.seq"), "ruled_labels")
    every = fired[0]
    for later in fired[1:]:
        every = every.unionByName(later)
    final = every.groupBy("start", "name", "day").agg(
        F.max_by("label", F.coalesce("seq", F.lit(-1 << 62))).alias("_ruled")).withColumnsRenamed(
        {"start": "_start", "name": "_name", "day": "_day"})
    changed = final.where(~F.col("_ruled").eqNullSafe(F.col("_start"))).withColumn("_fired", F.lit(True))
    ruled = F.when(F.col("_fired"), F.col("_ruled")).otherwise(F.col(label))
    return df.join(changed, _same_key(df, changed, label, name, day), "left").withColumn(label, ruled).drop(
        "_start", "_name", "_day", "_ruled", "_fired")


def drop_excluded(df: DataFrame, exclusions: RuleList, label: str, name: str, day: str = "date") -> DataFrame:
    """Drop the rows that any exclusion matches by label, raw name and day."""
    if exclusions.array is not None:
        return df.where(~excluded(F.col(label), F.col(name), F.col(day), exclusions))
    keys = df.select(F.col(label).alias("label"), F.col(name).alias("name"), F.col(day).alias("day")).distinct()
    days = _general_hits(keys, exclusions.table).select("day").distinct().withColumnRenamed("day", "_day")
    hits = _keyed_hits(keys.withColumn("seq", F.lit(None).cast("long")), exclusions.table).select(
        F.col("label").alias("_start"), F.col("name").alias("_name"), F.col("day").alias("_day")).distinct()
    kept = df.join(days, df[day].eqNullSafe(days["_day"]), "left_anti")
    return kept.join(hits, _same_key(kept, hits, label, name, day), "left_anti")


def _same_key(df: DataFrame, keys: DataFrame, label: str, name: str, day: str) -> Column:
    return (df[label].eqNullSafe(keys["_start"]) & df[name].eqNullSafe(keys["_name"]) & df[day].eqNullSafe(keys["_day"]))


def _in_range(day: Column) -> Column:
    return F.coalesce((F.col("date_from").isNull() | (day >= F.col("date_from")))
                      & (F.col("date_to").isNull() | (day <= F.col("date_to"))), F.lit(False))


def _keyed_hits(keys: DataFrame, table: DataFrame) -> DataFrame:
    """Rules that match a key (label, name, day) by its label, its name or both; a key's ``seq`` comes
    back as ``after``."""
    none = F.lit("")
    sought = keys.withColumnRenamed("seq", "after").select("*", F.inline(F.array(*[
        F.struct(F.lit(kind).alias("kind"), by_label.alias("by_label"), by_name.alias("by_name"))
        for kind, by_label, by_name in [("label", F.col("label"), none), ("name", none, F.col("name")),
                                        ("both", F.col("label"), F.col("name"))]])))
    kind = (F.when(F.col("match_name").isNull(), F.lit("label")).when(F.col("match_label").isNull(), F.lit("name"))
            .otherwise(F.lit("both")))
    rules = table.where("match_label IS NOT NULL OR match_name IS NOT NULL").select(
        kind.alias("kind"), F.coalesce("match_label", none).alias("by_label"), F.coalesce("match_name", none).alias("by_name"),
        *[c for c in table.columns if not c.startswith("match_")])
    return sought.join(rules, ["kind", "by_label", "by_name"]).where(_in_range(F.col("day")))


def _general_hits(keys: DataFrame, table: DataFrame) -> DataFrame:
    """The days of the keys with the rules that match any label and name on them, joined by year."""
    days = keys.select("day").distinct().withColumn("year", F.coalesce(F.year("day"), F.lit(0)))
    years = F.lit([r["year"] for r in days.select("year").distinct().collect()]).cast("array<int>")
    rules = table.where("match_label IS NULL AND match_name IS NULL").withColumn("year", F.explode(years)).where(
        F.col("year").between(F.coalesce(F.year("date_from"), F.lit(0)), F.coalesce(F.year("date_to"), F.lit(9999))))
    return days.join(rules, "year").where(_in_range(F.col("day")))


def split_labels(df: DataFrame, label: str = "label", part_no: str = "part_no", sep: str = "; ") -> DataFrame:
    """One row per part of a combined label 'A; B', parts numbered from 1; empty parts stay."""
    pattern = "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in sep)
    parts = df.select("*", F.posexplode_outer(F.split(F.col(label), pattern, -1)).alias("_pos", "_part"))
    return (parts.withColumn(label, F.col("_part"))
            .withColumn(part_no, (F.coalesce(F.col("_pos"), F.lit(0)) + 1).cast("int"))
            .drop("_pos", "_part"))
