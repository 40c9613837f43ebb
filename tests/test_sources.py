"""Round trips through the text formats: the tab-separated feed and export, CSV tables and
dictionary files. All rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tiegraph.operators.coding import Dictionaries, code_events
from tiegraph.sources.feed import read_coded_tsv, read_feed_tsv, write_coded_tsv
from tiegraph.sources.tables import (RAW_COLUMNS, read_csv_table, read_dictionary_tsv, read_raw_events,
                                     write_csv_table, write_new)


def test_feed_tsv_keeps_fields_and_zeros(spark):
    folder = tempfile.mkdtemp(prefix="feed-")
    os.makedirs(f"{folder}/1999")
    header = "\t".join(RAW_COLUMNS)
    fields = ["7", "1999-3-4", '"Rebels (Alpha', "Rebel", "Zarvona", "010", "-6.5", "Beta League", "Dissident",
              "Zarvona", "70", "1", "Daily One", "", "Zarvona", "1.5", "2.5", "events.1999.tab",
              "1999-03-05 10:00:00"]
    with open(f"{folder}/1999/events.1999.tab", "w") as fh:
        fh.write(header + "\n" + "\t".join(fields) + "\n")
    with open(f"{folder}/1999/notes.txt", "w") as fh:
        fh.write("not a feed file\n")
    rows = read_feed_tsv(spark, folder).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.event_id, r.source_name, r.cameo_code, r.target_name, r.publisher) == (
        7, '"Rebels (Alpha', "010", "Beta League", "Daily One")
    assert r.loaded_at == dt.datetime(1999, 3, 5, 10, 0)


def test_feed_tsv_by_position(spark):
    folder = tempfile.mkdtemp(prefix="feed-")
    with pytest.raises(FileNotFoundError):
        read_feed_tsv(spark, folder)
    with open(f"{folder}/a.tab", "w") as fh:
        fh.write("id\ttext\tcode\tmore\n7\tsaid \\ \"so\t010\tx\n8\tNA\t\tx\n")
    rows = read_feed_tsv(spark, folder, positions={"cameo_code": 2, "event_id": 0, "city": 1}).collect()
    assert sorted(map(tuple, rows), key=lambda r: r[1]) == [("010", 7, 'said \\ "so'), (None, 8, "NA")]


def test_coded_export_reads_back_unchanged(spark, small_dir):
    from tiegraph.sources.tables import read_table
    raw = read_raw_events(spark, small_dir)
    dicts = Dictionaries.build(read_table(spark, small_dir, "country_codes"), read_table(spark, small_dir, "sector_codes"))
    coded = code_events(raw, dicts).withColumn("event_date", F.col("date"))
    path = tempfile.mkdtemp(prefix="export-") + "/coded"
    write_coded_tsv(coded, path)
    back = read_coded_tsv(spark, path).drop("year")
    cols = back.columns
    want = coded.select(*cols)
    assert back.count() == want.count()
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
    with pytest.raises(Exception):
        write_coded_tsv(coded, path)


def test_csv_table_round_trip(spark):
    df = spark.createDataFrame([("A", ["G1", "G2"], None, 1.5), ("B, the second", [], "x", None)],
                               "actor string, groups array<string>, note string, score double")
    path = tempfile.mkdtemp(prefix="csv-") + "/table"
    write_csv_table(df, path)
    back = read_csv_table(spark, path, "actor string, groups string, note string, score double")
    assert sorted(back.collect()) == [("A", "G1; G2", None, 1.5), ("B, the second", "", "x", None)]


def test_dictionary_tsv_numbers_lines(spark):
    path = tempfile.mkdtemp(prefix="dict-") + "/countries.txt"
    with open(path, "w") as fh:
        fh.write("Northland\tNTH\t10\nSouthland\tSTH\t20\textra\nNorthland\tNRT\t11\n")
    rows = read_dictionary_tsv(spark, path, ["country", "iso", "cow"]).orderBy("line_no").collect()
    assert [(r.line_no, r.country, r.iso, r.cow) for r in rows] == [
        (1, "Northland", "NTH", "10"), (2, "Southland", "STH", "20"), (3, "Northland", "NRT", "11")]


def test_write_new_refuses_existing_path(spark):
    path = tempfile.mkdtemp(prefix="out-") + "/t"
    df = spark.range(3)
    write_new(df, path)
    with pytest.raises(Exception):
        write_new(df, path)
    assert spark.read.parquet(path).count() == 3
