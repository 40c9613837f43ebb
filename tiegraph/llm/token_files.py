"""Flat files of token ids without an index, and token counts from a scan for separators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiegraph.llm.shared_files import dealt_reads, new_file, open_folder
from tiegraph.llm.vocabulary import load_vocabulary
from tiegraph.session import staged

BLOCK_TOKENS = 1 << 21


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_token: str = "<|endoftext|>",
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write each partition's texts as one flat file of ids, each text followed by ``end_token``.

    Returns the list of documents as written: ``file``, ``ordinal`` (position in the file,
    from 0) and the id. Ids take two bytes, or four for vocabularies beyond 65,536 entries.
    An end token spelled out in a text is encoded as ordinary text, so a separator always
    ends a document. A null text is an empty document; repeated rows are written again.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = load_vocabulary(vocabulary)
        end = np.array([encoder.encode_single_token(end_token)])
        name, system, path = new_file(folder, ".tokens")
        written = 0
        with system.open_output_stream(path) as out:
            for batch in batches:
                for text in batch["text"]:
                    ids = encoder.encode_to_numpy(text or "", disallowed_special=())
                    out.write(np.concatenate([ids, end]).astype(id_type(encoder.n_vocab)).tobytes())
                yield pd.DataFrame({"file": name, "ordinal": np.arange(written, written + len(batch)),
                                    "id": batch["id"]})
                written += len(batch)

    written = source.mapInPandas(write, f"file string, ordinal long, id {source.schema['id'].dataType.simpleString()}")
    return staged(written.withColumnRenamed("id", id_col), "token_file_documents")


def id_type(n_vocab: int) -> str:
    return "<u2" if n_vocab <= 1 << 16 else "<u4"


def count_tokens(files: DataFrame, folder: str, end_id: int, dtype: str = "<u2",
                 block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Tokens of every document in flat token files: ``file``, ``ordinal``, ``n_tokens``.

    ``files`` lists the file names in its column ``file``. Files are read in blocks by many
    tasks. Each block reports where its separators are, and a running scan over a file's
    blocks carries the last separator and the number of documents across block edges, so a
    document may span any number of blocks. Separators are not counted; a last document
    without one ends with its file. Empty files hold no documents.
    """
    blocks = staged(files.select("file").where("file IS NOT NULL").distinct()
                    .mapInPandas(lambda b: _blocks(b, folder, dtype, block_tokens),
                                 "file string, first long, tokens long, closes boolean"), "token_blocks")
    found = staged(dealt_reads(blocks).mapInPandas(
        lambda b: _separators(b, folder, end_id, dtype),
        "file string, first long, start long, stop long, lengths array<long>"), "separators")
    earlier = Window.partitionBy("file").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    carried = found.select("file", "first", "start", "stop", F.size("lengths").alias("documents")).select(
        "file", "first",
        (F.col("start") - F.coalesce(F.last("stop", True).over(earlier), F.lit(-1)) - 1).alias("opening"),
        F.coalesce(F.sum("documents").over(earlier), F.lit(0)).alias("ended"))
    within = found.where(F.size("lengths") > 0).join(carried, ["file", "first"])
    return within.select("file", "opening", "ended", F.posexplode("lengths").alias("at", "length")).select(
        "file", (F.col("ended") + F.col("at")).alias("ordinal"),
        F.when(F.col("at") == 0, F.col("opening")).otherwise(F.col("length")).alias("n_tokens"))


def _blocks(batches: Iterator[pd.DataFrame], folder: str, dtype: str, block_tokens: int) -> Iterator[pd.DataFrame]:
    system, root = open_folder(folder)
    for batch in batches:
        for name in batch["file"]:
            size = system.get_file_info(f"{root}/{name}").size // np.dtype(dtype).itemsize
            first = np.arange(0, size, block_tokens)
            yield pd.DataFrame({"file": name, "first": first, "tokens": np.minimum(block_tokens, size - first),
                                "closes": first + block_tokens >= size})


def _separators(batches: Iterator[pd.DataFrame], folder: str, end_id: int, dtype: str) -> Iterator[pd.DataFrame]:
    """Per block: its first and last separator and the tokens before each; the first count
    is only what this block holds, and the scan replaces it."""
    system, root = open_folder(folder)
    width = np.dtype(dtype).itemsize
    for batch in batches:
        for block in batch.itertuples():
            with system.open_input_file(f"{root}/{block.file}") as source:
                ids = np.frombuffer(source.read_at(block.tokens * width, block.first * width), dtype)
            ends = np.flatnonzero(ids == end_id)
            if block.closes and ids[-1] != end_id:
                ends = np.append(ends, len(ids))
            edges = (block.first + ends[[0, -1]]).tolist() if len(ends) else [None, None]
            yield pd.DataFrame({"file": [block.file], "first": [block.first],
                                "start": pd.array([edges[0]], "Int64"), "stop": pd.array([edges[1]], "Int64"),
                                "lengths": [np.diff(ends, prepend=-1) - 1]})
