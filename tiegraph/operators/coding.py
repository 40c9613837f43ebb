"""Coding events against the country and sector dictionaries.

Dictionaries are small and fixed in size. When a dictionary has at most
``MAX_LITERAL_ENTRIES`` entries it is turned into a map literal, so coding runs inside
the scan stage with no join or shuffle. A larger dictionary is joined instead: countries
by an equi-join, and sectors through the distinct sector lists of the events, so the
event rows never regroup.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiegraph.functions import AGENT_PRIORITY, agent_from_ranks, parse_date, parse_score, quad_class
from tiegraph.functions.coding import NO_AGENT

MAX_LITERAL_ENTRIES = 20_000
UNKNOWN_ISO = "---"
UNKNOWN_COW = 0


def latest_by_line(df: DataFrame, key: str, values: list[str], order: str = "line_no") -> DataFrame:
    """One row per key, its values from the row with the highest line number."""
    best = F.max_by(F.struct(*values), F.col(order))
    return df.groupBy(key).agg(best.alias("_v")).select(key, *[F.col(f"_v.{v}").alias(v) for v in values])


def country_lookup(country_codes: DataFrame) -> DataFrame:
    """country -> (iso, cow); the later line wins for a repeated name."""
    return latest_by_line(country_codes, "country", ["iso", "cow"])


def sector_lookup(sector_codes: DataFrame) -> DataFrame:
    """phrase -> agent; the later line wins for a repeated phrase."""
    return latest_by_line(sector_codes, "phrase", ["agent"])


def _latest_small(df: DataFrame, key: str, values: list[str], limit: int,
                  order: str = "line_no") -> dict | None:
    """key -> values of the latest line, when the dictionary has at most ``limit`` lines
    (a bounded collect, no shuffle), else None."""
    rows = df.select(order, key, *values).limit(limit + 1).collect()
    if len(rows) > limit:
        return None
    latest = {}
    for r in sorted(rows, key=lambda r: r[order]):
        if r[key] is not None:
            latest[r[key]] = tuple(r[v] for v in values)
    return latest


@dataclass
class Dictionaries:
    """Country and sector dictionaries prepared for coding."""

    countries: DataFrame          # country, iso, cow
    sectors: DataFrame            # phrase, agent
    country_map: Column | None    # country -> struct(iso, cow), when small
    phrase_rank: Column | None    # phrase -> rank of its agent in AGENT_PRIORITY, when small

    @classmethod
    def build(cls, country_codes: DataFrame, sector_codes: DataFrame,
              limit: int = MAX_LITERAL_ENTRIES) -> "Dictionaries":
        countries = country_lookup(country_codes)
        sectors = sector_lookup(sector_codes)
        crows = _latest_small(country_codes, "country", ["iso", "cow"], limit)
        srows = _latest_small(sector_codes, "phrase", ["agent"], limit)
        cmap = pmap = None
        if crows is not None:
            entries = [x for country, (iso, cow) in crows.items() for x in
                       (F.lit(country), F.struct(F.lit(iso).cast("string").alias("iso"),
                                                 F.lit(cow).cast("int").alias("cow")))]
            cmap = (F.create_map(*entries) if entries
                    else F.create_map().cast("map<string,struct<iso:string,cow:int>>"))
        if srows is not None:
            ranks = {a: i + 1 for i, a in enumerate(AGENT_PRIORITY)}
            entries = [x for phrase, (agent,) in srows.items() if agent in ranks
                       for x in (F.lit(phrase), F.lit(ranks[agent]))]
            pmap = F.create_map(*entries) if entries else F.create_map().cast("map<string,int>")
        return cls(countries, sectors, cmap, pmap)


def with_country(df: DataFrame, country: str, iso_out: str | None, cow_out: str | None,
                 dicts: Dictionaries) -> DataFrame:
    """Add the ISO and numeric code of an exact country name; unknown or null give '---' and 0."""
    if dicts.country_map is not None:
        hit = F.try_element_at(dicts.country_map, F.col(country))
        cols = {}
        if iso_out:
            cols[iso_out] = F.coalesce(hit["iso"], F.lit(UNKNOWN_ISO))
        if cow_out:
            cols[cow_out] = F.coalesce(hit["cow"], F.lit(UNKNOWN_COW)).cast("int")
        return df.withColumns(cols)
    look = dicts.countries.select(F.col("country").alias("_c"), F.col("iso").alias("_iso"),
                                  F.col("cow").alias("_cow"))
    joined = df.join(look, df[country] == look["_c"], "left")
    cols = {}
    if iso_out:
        cols[iso_out] = F.coalesce(F.col("_iso"), F.lit(UNKNOWN_ISO))
    if cow_out:
        cols[cow_out] = F.coalesce(F.col("_cow"), F.lit(UNKNOWN_COW)).cast("int")
    return joined.withColumns(cols).drop("_c", "_iso", "_cow")


def with_agent(df: DataFrame, sectors: str, out: str, dicts: Dictionaries) -> DataFrame:
    """Add the agent code of a comma-separated sector list (see ``agent_from_ranks``)."""
    if dicts.phrase_rank is not None:
        return df.withColumn(out, agent_from_ranks(sectors, dicts.phrase_rank))
    ranks = F.create_map(*[x for i, a in enumerate(AGENT_PRIORITY) for x in (F.lit(a), F.lit(i + 1))])
    ranked = dicts.sectors.select("phrase", F.try_element_at(ranks, F.col("agent")).alias("_rank"))
    lists = df.select(F.col(sectors).alias("_s")).where(F.col("_s").isNotNull()).distinct()
    best = (lists.select("_s", F.explode(F.split("_s", ",", -1)).alias("phrase"))
            .join(ranked, "phrase", "left").groupBy("_s").agg(F.min("_rank").alias("_best")))
    priority = F.array(*[F.lit(a) for a in AGENT_PRIORITY])
    joined = df.join(best, df[sectors] == best["_s"], "left")
    return (joined.withColumn(out, F.coalesce(F.try_element_at(priority, F.col("_best")), F.lit(NO_AGENT)))
            .drop("_s", "_best"))


def code_events(raw: DataFrame, dicts: Dictionaries) -> DataFrame:
    """Add country codes and agent codes for both ends, the parsed date, score and action class."""
    df = with_country(raw, "source_country", "iso_src", "cow_src", dicts)
    df = with_country(df, "target_country", "iso_tgt", "cow_tgt", dicts)
    df = with_agent(df, "source_sectors", "agent_src", dicts)
    df = with_agent(df, "target_sectors", "agent_tgt", dicts)
    return df.withColumns({
        "date": parse_date("event_date"),
        "goldstein": parse_score("intensity"),
        "quad": quad_class("cameo_code"),
    })


def drop_uncoded(coded: DataFrame) -> DataFrame:
    """Keep events whose countries and agents were all coded (none is '---')."""
    cond = F.lit(True)
    for c in ("iso_src", "iso_tgt", "agent_src", "agent_tgt"):
        cond = cond & (F.col(c) != UNKNOWN_ISO)
    return coded.where(cond)


def convert_country_codes(df: DataFrame, crosswalk: DataFrame, src: str, key: str, dst: str, out: str,
                          overrides: dict | None = None) -> DataFrame:
    """Add ``out``: the crosswalk's ``dst`` code for the value of ``src`` matched on ``key``
    (name to ISO, numeric code to ISO, name to numeric code); ``overrides`` (value -> code)
    win over the crosswalk, and an unmatched value gives null."""
    look = crosswalk.select(F.col(key).alias("_k"), F.col(dst).alias("_code")).dropDuplicates(["_k"])
    joined = df.join(look, df[src] == look["_k"], "left")
    code = F.col("_code")
    if overrides:
        pairs = [x for k, v in overrides.items() for x in (F.lit(k), F.lit(v))]
        code = F.coalesce(F.try_element_at(F.create_map(*pairs), F.col(src)), code)
    return joined.withColumn(out, code).drop("_k", "_code")
