"""Preparing a training corpus: from raw documents to token ids, in five stages.

Each stage takes (spark, docs, tables_dir), applies one operator to everything its predecessor
kept, and returns the documents it keeps with the same columns; the last returns tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiegraph.llm import bpe, decontamination, pseudonyms, queries, simhash, toxicity
from tiegraph.session import staged
from tiegraph.sources.tables import read_table


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``docs`` can have it."""
    return name + "_" * max(map(len, docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose text is probably not toxic, by a model of the folder's labels.

    Null and empty texts stay, and repeated rows share their fate."""
    score = free_name(docs, "toxicity")
    scored = toxicity.with_toxicity(docs, queries.fit_on_labels(spark, tables_dir), out=score)
    return scored.where(F.col(score) < queries.TOXIC_FROM).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of every near-duplicate class: that with the smallest id, the first of several.

    Rows have keys of their own, so an id may be null or shared by different texts. Texts
    without words, nulls included, are one class."""
    row = free_name(docs, "row")
    numbered = staged(docs.withColumn(row, F.monotonically_increasing_id()), "numbered_documents")
    keyed = numbered.select(F.struct(F.col("doc_id").isNull(), "doc_id", row).alias("key"), "text")
    classes = simhash.near_duplicates(keyed, id_col="key", words=3, max_bits=3)
    first = classes.where(F.col("key") == F.col("component_id")).select(F.col("key")[row].alias(row))
    return numbered.join(first, row, "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no benchmark item, neither exact nor slightly changed.

    Null and empty texts contain none."""
    found = free_name(docs, "found")
    searched = decontamination.with_benchmark_passages(docs, read_table(spark, tables_dir, "benchmark"), out=found)
    return searched.where(F.size(found) == 0).select(docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with pseudonyms for personal data and the length of the new text (null for a null text)."""
    return pseudonyms.pseudonymize(docs, queries.PSEUDONYM_KEY).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, with their number and digests of the ids and their text.

    A null text is encoded as an empty one; repeated rows are each encoded."""
    return queries.token_digests(bpe.encode_documents(docs, queries.vocabulary_path()))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", replace_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the folder's documents, each written as Parquet and read by the next."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), f"corpus_{name}")
    return docs
