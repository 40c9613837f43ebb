"""Token counts of flat files against direct encoding, and separators at every block edge."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tiegraph.llm.shared_files import dealt_reads
from tiegraph.llm.token_files import count_tokens, write_token_files
from tiegraph.llm.vocabulary import load_vocabulary


def test_counts_equal_direct_encoding(spark, vocabulary, tmp_path):
    texts = ["", None, "one", "two words", "a <|endoftext|> b", "long " * 900, "one", ""]
    docs = spark.createDataFrame([(i // 2, t, "x", 0) for i, t in enumerate(texts)],
                                 "doc_id long, text string, file string, ordinal int").repartition(3)
    written = write_token_files(docs, str(tmp_path / "tokens"), vocabulary)
    encoder = load_vocabulary(vocabulary)
    want = sorted((i // 2, len(encoder.encode_ordinary(t or ""))) for i, t in enumerate(texts))
    for block in (1, 7, 1 << 20):
        counts = count_tokens(written, str(tmp_path / "tokens"), 50256, block_tokens=block)
        got = written.join(counts, ["file", "ordinal"]).collect()
        assert sorted((r.doc_id, r.n_tokens) for r in got) == want


def test_blocks_without_and_with_only_separators(spark, tmp_path):
    files = {"a": [5, 5, 5, 5, 5, 9, 9, 9, 5], "b": [9], "c": [], "d": [5, 5, 5], "e": [9, 5, 9]}
    for name, ids in files.items():
        (tmp_path / name).write_bytes(np.array(ids, "<u2").tobytes())
    names = spark.createDataFrame([(n,) for n in [*files, "a", None]], "file string")
    want = [("a", 0, 5), ("a", 1, 0), ("a", 2, 0), ("a", 3, 1), ("b", 0, 0), ("d", 0, 3), ("e", 0, 0), ("e", 1, 1)]
    for block in (1, 2, 3, 100):
        got = count_tokens(names, str(tmp_path), 9, block_tokens=block).collect()
        assert sorted((r.file, r.ordinal, r.n_tokens) for r in got) == want


def test_empty_table(spark, vocabulary, tmp_path):
    written = write_token_files(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path), vocabulary)
    assert count_tokens(written, str(tmp_path), 50256).count() == 0


def test_more_tasks_for_more_reads(spark):
    tasks = {n: dealt_reads(spark.range(n)).rdd.getNumPartitions() for n in (0, 1, 5, 300, 6400)}
    assert tasks == {0: 1, 1: 1, 5: 5, 300: 32, 6400: 100}
    sizes = dealt_reads(spark.range(6400)).groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in sizes) <= 80
