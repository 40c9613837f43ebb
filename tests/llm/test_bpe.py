"""BPE encoding against the tokenizers library, and exact round trips. All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tiegraph.llm import bpe

ODD_TEXTS = ["", " ", "it's we'll 'r're", "a\x1cb\x85c\xa0d 　e", "naïve Straße 日本語のテキスト 🙂👩‍👩‍👧",
             "end<|endoftext|> of <|endoftext|>", "\n\n  x\t\t y  \n", "� \x00 ​", "1234567 ½ ²"]


@pytest.fixture(scope="module")
def library(vocabulary):
    return Tokenizer.from_file(vocabulary)


def long_texts():
    rng = random.Random(3)
    parts = ["the", "strasse", "'s", "'", " ", "  ", "\n", "\n\n", "é", "日本", "🙂", "12", "...", "<|endoftext|>", "ing"]
    yield from ("".join(rng.choices(parts, k=k)) for k in (50, 700, 700, 700, 3000))
    yield from (" ".join(rng.choices(parts, k=k)) for k in (300, 2000))
    yield "x" * 3000 + " " * 500 + "aé" * 700 + " end"


def test_joined_pieces_equal_the_library(vocabulary, library):
    for text in [*ODD_TEXTS, *long_texts()]:
        want = library.encode(text, add_special_tokens=False).ids
        for piece in (7, 64, 1000, bpe.PIECE_CHARS):
            assert bpe.encode_text(text, vocabulary, piece).tolist() == want


def test_documents_round_trip(spark, vocabulary, library):
    texts = [*ODD_TEXTS, *long_texts(), None, "the same", "the same"]
    docs = spark.createDataFrame([(i // 2, t, b"x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, token_ids binary")
    got = bpe.decode_documents(bpe.encode_documents(docs, vocabulary), vocabulary).collect()
    assert len(got) == len(texts)
    for row, text in zip(got, texts):                 # rows keep their order within one scan
        ids = np.frombuffer(row.token_ids, "<u4").tolist()
        assert ids == library.encode(text or "", add_special_tokens=False).ids
        assert row.text == library.decode(ids, skip_special_tokens=False) == (text or "")


def test_empty_table(spark, vocabulary):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.decode_documents(bpe.encode_documents(docs, vocabulary), vocabulary).count() == 0
