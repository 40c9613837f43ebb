"""Corpus queries: each applies one operator to a whole table of a folder of Parquet tables.

Every function takes (spark, tables_dir) and returns a DataFrame. Tokenizer files come from
the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiegraph.llm import (bpe, decontamination, infilling, language_model, licenses, neighbours, pseudonyms, set_join,
                          simhash, token_files, toxicity, warc, whitening)
from tiegraph.llm.vocabulary import load_vocabulary
from tiegraph.session import fresh_path
from tiegraph.sources.tables import read_table

TOXIC_FROM = 0.7
CAPTURED_AT = "2024-01-01T00:00:00Z"
END_OF_TEXT = "<|endoftext|>"
PSEUDONYM_KEY = "replace in production"
LICENSE_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold, from the CRC-32 of its id written as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def pseudonymized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms, and how many were."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymize(documents, PSEUDONYM_KEY, count="n_replaced")


def simhash_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class of every document by the SimHash of its three-word shingles."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), words=3, max_bits=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding, by inner product."""
    embeddings = read_table(spark, tables_dir, "embeddings")
    return neighbours.nearest_vectors(embeddings, embeddings.where(F.col("vec_id") % 20 == 0), k=20)


def language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document, learned from six sevenths of them."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = fold(F.col("doc_id"), 7) == 2
    return language_model.score_texts(documents, documents.where(~held_out), vocabulary_path(), END_OF_TEXT).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def fit_on_labels(spark: SparkSession, tables_dir: str) -> toxicity.ToxicityModel:
    """The toxicity model learned from the labelled documents outside the held-out fold.

    The labels are thinned out to the size of a training set before they meet the texts, so they
    are small enough to broadcast and no text is shuffled."""
    documents, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    labels = labels.where((fold(F.col("doc_id"), 3) != 1) & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    labels = toxicity.thin_out(labels, "doc_id", toxicity.TRAINING_ROWS)
    return toxicity.fit_toxicity(documents.select("doc_id", "text").join(F.broadcast(labels), "doc_id"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    scored = toxicity.with_toxicity(read_table(spark, tables_dir, "documents").select("doc_id", "text"),
                                    fit_on_labels(spark, tables_dir), out="score")
    return scored.select("doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to a WARC archive and read back through its capture index."""
    pages = read_table(spark, tables_dir, "pages")
    folder = fresh_path(spark, "warc")
    warc.write_archive(pages, folder, CAPTURED_AT)
    return warc.find_captures(spark, folder, pages).select(
        F.col("page_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, counted by a scan of flat token files for their separators."""
    folder = fresh_path(spark, "token_files")
    vocabulary = load_vocabulary(vocabulary_path())
    written = token_files.write_token_files(read_table(spark, tables_dir, "documents"), folder, vocabulary_path(),
                                            END_OF_TEXT)
    counts = token_files.count_tokens(written, folder, vocabulary.encode_single_token(END_OF_TEXT),
                                      token_files.id_type(vocabulary.n_vocab))
    return written.join(counts, ["file", "ordinal"]).select("doc_id", "n_tokens", "file", "ordinal")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text they decode to."""
    documents = read_table(spark, tables_dir, "documents")
    return token_digests(bpe.encode_documents(documents, vocabulary_path())).drop("token_ids")


def token_digests(tokens: DataFrame) -> DataFrame:
    decoded = bpe.decode_documents(tokens, vocabulary_path())
    return decoded.select("doc_id", "token_ids", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def license_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License labels of every document, with the places of three common phrases."""
    scanned = licenses.scan_licenses(read_table(spark, tables_dir, "documents"), LICENSE_PHRASES)
    phrase_labels, starts = F.col("phrase_places.label"), F.col("phrase_places.start")
    return scanned.select(
        "doc_id", "n_words", F.size("phrase_places").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        _label_list(phrase_labels).alias("base_labels"),
        _label_list(F.concat(phrase_labels, F.col("statements.label"))).alias("labels"), "score")


def _label_list(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document, exact or slightly changed."""
    documents, benchmark = (read_table(spark, tables_dir, t) for t in ("documents", "benchmark"))
    found = decontamination.with_benchmark_passages(documents.select("doc_id", "text"), benchmark)
    return found.select("doc_id", F.explode("passages").alias("found")).select(
        "doc_id", F.col("found.item").alias("item_id"), "found.edits", "found.end")


def infilling_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is cut for fill-in-the-middle training, with digests of the example and of
    the text restored from it."""
    made = infilling.infilling_examples(read_table(spark, tables_dir, "documents"))
    restored = infilling.restore_text(F.col("output"), F.col("form"))
    return made.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of documents that share at least 80 % of their five-word shingles."""
    return set_join.similar_texts(read_table(spark, tables_dir, "documents"), words=5, percent=80).select(
        "doc_id", F.col("n_shingles").cast("long").alias("n_shingles"), "component_id")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the four leading principal components, scaled to unit variance."""
    white = whitening.whiten(read_table(spark, tables_dir, "embeddings"), components=4)
    return white.withColumn("deviation", F.col("deviation").cast("long"))
