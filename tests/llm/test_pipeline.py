"""Every stage of the corpus pipeline on odd rows. All texts and personal data are made up."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tiegraph.sources.tables import read_table

PLAIN = "The ferry leaves the northern harbour at seven and reaches the island before the shops open."
OTHER = "Potatoes keep for months in a dark cellar, provided that nobody stores apples right beside them."


@pytest.fixture(scope="module")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def made(spark, tables, rows):
    """Documents of the folder's own types, with further columns whose names could clash."""
    given = read_table(spark, tables, "documents")
    values = spark.createDataFrame([(i, t) for i, t in rows], "doc_id long, text string")
    rest = [F.lit(None).cast(f.dataType).alias(f.name) for f in given.schema if f.name not in ("doc_id", "text")]
    clashing = [F.lit(7).alias(n) for n in ("_rows", "row", "toxicity", "_toxicity", "found", "_found", "component_id", "key")]
    return values.select("doc_id", "text", *rest, *clashing)


def kept(docs):
    return sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)


def test_stages_keep_the_columns_and_survive_an_empty_table(spark, tables):
    empty = made(spark, tables, [])
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, empty, tables)
        assert out.count() == 0, name
        assert name == "encoding" or out.columns == empty.columns


def test_toxic_documents_go(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")      # the smallest folder has too few labels to learn from
    labelled = read_table(spark, tables, "labels").where("toxic = 1").select("doc_id")
    toxic = read_table(spark, tables, "documents").join(labelled, "doc_id").where("text <> ''").select("text").collect()
    clean = [(1, PLAIN), (1, PLAIN), (None, OTHER), (2, None), (3, "")]
    rows = kept(corpus_pipeline.drop_toxic(
        spark, made(spark, tables, [*clean, *((100 + i, r.text) for i, r in enumerate(toxic))]), tables))
    assert [r for r in rows if r[0] is None or r[0] < 100] == sorted(clean, key=str)
    assert len(rows) - len(clean) <= len(toxic) / 2


def test_one_row_of_each_near_duplicate_class_stays(spark, tables):
    rows = [(5, PLAIN), (4, PLAIN), (4, PLAIN), (4, OTHER), (None, OTHER), (None, "Something else that nobody repeats."),
            (9, None), (8, ""), (8, None)]
    out = kept(corpus_pipeline.drop_near_duplicates(spark, made(spark, tables, rows), tables))
    assert [r for r in out if r[1]] == sorted(
        [(4, PLAIN), (4, OTHER), (None, "Something else that nobody repeats.")], key=str)
    assert [r[0] for r in out if not r[1]] == [8]


def test_documents_with_benchmark_items_go(spark, tables):
    item = read_table(spark, tables, "benchmark").orderBy(F.length("text").desc()).first().text
    clean = [(1, PLAIN), (1, PLAIN), (None, OTHER), (2, None), (3, "")]
    docs = made(spark, tables, [*clean, (4, f"{PLAIN} {item} {OTHER}"), (None, item), (1, item)])
    assert kept(corpus_pipeline.drop_benchmark_leaks(spark, docs, tables)) == sorted(clean, key=str)


def test_personal_data_is_replaced_everywhere(spark, tables):
    rows = [(1, "write to someone@mail.example"), (1, "write to someone@mail.example"), (None, PLAIN), (2, None), (3, "")]
    out = corpus_pipeline.replace_personal_data(spark, made(spark, tables, rows), tables).collect()
    assert len(out) == 5 and not any("someone" in (r.text or "") for r in out)
    assert len({r.text for r in out if r.doc_id == 1}) == 1
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in out)


def test_every_document_is_encoded(spark, tables, vocabulary):
    rows = [(1, PLAIN), (1, PLAIN), (None, OTHER), (2, None), (3, "")]
    out = corpus_pipeline.encode(spark, made(spark, tables, rows), tables).collect()
    assert sorted(str(r.doc_id) for r in out) == ["1", "1", "2", "3", "None"]
    assert all((r.n_tokens == 0) == (r.doc_id in (2, 3)) for r in out)
