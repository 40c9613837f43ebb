"""Boundary cases of the column expressions, on small rows built here (names are invented)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tiegraph.functions import (agent_from_ranks, elapsed_months, month_index, parse_date, parse_score,
                                period_number, quad_class, quad_name, specific_name)
from tiegraph.functions.coding import AGENT_PRIORITY
from tiegraph.functions.names import attributed_label
from tiegraph.operators.coding import Dictionaries, with_agent, with_country

D = dt.date


def _one_col(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def _values(df, expr):
    return [r[0] for r in df.select(expr).collect()]


def test_specific_name(spark):
    names = ["A (B)", "A", "A (B) (C)", "A (B (C))", "A ()", None, "Rebels (Zarvona)"]
    got = _values(_one_col(spark, names), specific_name("v"))
    assert got == ["B", "A", "B", "C", "A ()", None, "Zarvona"]


def test_attributed_label(spark):
    df = spark.createDataFrame([("Rebels (Northland)", "Northland"), ("Rebels (Northland)", "Southland"),
                                ("Northland", None), (None, "Northland")], "n string, c string")
    assert _values(df, attributed_label("n", "c")) == ["Unattributed", "Northland", "Northland", None]


def test_quad_class(spark):
    codes = ["057", "060", "094", "100", "145", "150", "204", "x", " 042", "21", "", None, "x12", "01"]
    got = _values(_one_col(spark, codes), quad_class("v"))
    assert got == [1, 2, 2, 3, 3, 4, 4, None, 1, None, None, None, None, 1]


def test_quad_name(spark):
    got = _values(_one_col(spark, [1, 2, 3, 4, None, 7], "int"), quad_name("v"))
    assert got == ["Verbal Cooperation", "Material Cooperation", "Verbal Conflict", "Material Conflict", None, None]


def test_parse_date_lenient_and_strict(spark):
    texts = ["2003-07-04", "2003-7-4", "2003-02-30", "31/12/2001", "", None, "2000-02-29"]
    got = _values(_one_col(spark, texts), parse_date("v"))
    assert got == [D(2003, 7, 4), D(2003, 7, 4), None, None, None, None, D(2000, 2, 29)]


def test_parse_score(spark):
    got = _values(_one_col(spark, ["-6.5", "10", "N/A", "--", None, " 3"]), parse_score("v"))
    assert got[:5] == [-6.5, 10.0, None, None, None]
    assert _values(_one_col(spark, ["NaN", "Infinity", "5d", "1e1", "+.5"]), parse_score("v")) == [None, None, None, 10.0, 0.5]


def test_period_number_half_open(spark):
    breaks = [D(2000, 9, 28), D(2004, 11, 11), D(2006, 1, 25), D(2007, 6, 1)]
    days = [D(2000, 9, 27), D(2000, 9, 28), D(2007, 5, 31), D(2007, 6, 1), None]
    got = _values(_one_col(spark, days, "date"), period_number("v", breaks))
    assert got == [0, 1, 3, 4, None]


def test_elapsed_months_ignores_days(spark):
    df = spark.createDataFrame([(D(2000, 2, 1), D(2000, 1, 31)), (D(2001, 1, 1), D(1999, 12, 31))],
                               "a date, b date")
    assert _values(df, elapsed_months("a", "b")) == [1, 13]


def test_month_index_axis(spark):
    got = _values(_one_col(spark, [D(1995, 1, 1), D(2014, 9, 1), D(1995, 12, 31)], "date"), month_index("v"))
    assert got == [1, 237, 12]


def test_agent_priority(spark):
    ranks = F.create_map(F.lit("Rebel"), F.lit(AGENT_PRIORITY.index("REB") + 1),
                         F.lit("Military"), F.lit(AGENT_PRIORITY.index("MIL") + 1),
                         F.lit("Unknown sector"), F.lit(AGENT_PRIORITY.index("---") + 1))
    lists = ["Rebel,Military", "Unknown sector", "Nothing,Else", None, "Rebel, Military", ""]
    got = _values(_one_col(spark, lists), agent_from_ranks("v", ranks))
    assert got == ["MIL", "---", "OTH", "OTH", "REB", "OTH"]


def _dicts(spark, limit=20_000):
    countries = spark.createDataFrame(
        [(1, "Northland", "NTH", 10), (2, "Southland", "STH", 20), (3, "Northland", "NRT", 11)],
        "line_no int, country string, iso string, cow int")
    sectors = spark.createDataFrame(
        [(1, "Rebel", "REB", None), (2, "Military", "MIL", None), (3, "Rebel", "OPP", None)],
        "line_no int, phrase string, agent string, parent string")
    return Dictionaries.build(countries, sectors, limit=limit)


def test_country_and_agent_coding_both_paths(spark):
    events = spark.createDataFrame(
        [(1, "Northland", "Rebel,Military"), (2, "Westland", "Rebel"), (3, None, None), (4, "northland", "Other")],
        "event_id int, country string, sectors string")
    for limit in (20_000, 0):
        dicts = _dicts(spark, limit)
        coded = with_agent(with_country(events, "country", "iso", "cow", dicts), "sectors", "agent", dicts)
        rows = sorted((r.event_id, r.iso, r.cow, r.agent) for r in coded.collect())
        assert rows == [(1, "NRT", 11, "MIL"), (2, "---", 0, "OPP"), (3, "---", 0, "OTH"), (4, "---", 0, "OTH")]


def test_fill_missing(spark):
    from tiegraph.functions import fill_missing
    assert _values(_one_col(spark, ["a", "", None, " "]), fill_missing("v")) == ["a", "NULL", "NULL", " "]
