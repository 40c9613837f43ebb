"""Exact byte-level BPE encoding of texts of any length, and decoding.

A long text is cut in halves down to short pieces, which are encoded side by side. Tokens
near a cut may differ from those of the whole text, so each join re-encodes a window around
it, and the window grows until its first and last words come out as both sides have them.
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiegraph.llm.vocabulary import load_vocabulary, token_widths

PIECE_CHARS = 8192
WINDOW_CHARS = 64
THREADS = 2
# No token spans the start of white space after a visible character.
SURE_CUT = re.compile(r"(?<=\S)[ \n]")


def encode_text(text: str, vocabulary: str, piece_chars: int = PIECE_CHARS) -> np.ndarray:
    """The token ids of ``text``; special tokens written out in the text keep their own id."""
    encoder = load_vocabulary(vocabulary)

    def encode(part: str) -> np.ndarray:
        return encoder.encode_to_numpy(part, allowed_special="all")

    if len(text) <= piece_chars:
        return encode(text)
    pieces = [text[i:i + piece_chars] for i in range(0, len(text), piece_chars)]
    widths = token_widths(vocabulary)
    with ThreadPoolExecutor(THREADS) as pool:
        parts = list(zip(pieces, pool.map(encode, pieces)))
        while len(parts) > 1:
            joined = pool.map(lambda pair: _join(*pair, encode, widths), zip(parts[::2], parts[1::2]))
            parts = [*joined, *parts[len(parts) // 2 * 2:]]
    return parts[0][1]


def _join(left: tuple, right: tuple, encode, widths: np.ndarray) -> tuple[str, np.ndarray]:
    """The text and token ids of two encoded neighbours."""
    reach = WINDOW_CHARS
    while True:
        before, after = left[0][-reach:], right[0][:reach]
        opening = _stretch(before, reach >= len(left[0]))
        closing = _stretch(after, reach >= len(right[0]), last=True)
        if opening and closing:
            ids = encode(before[opening[0]:] + after[:closing[1]])
            kept = len(left[1]) - _count(left[1][::-1], before[opening[0]:], widths)
            resumed = _count(right[1], after[:closing[1]], widths)
            first = _count(left[1][kept:], before[slice(*opening)], widths)
            last = _count(right[1][:resumed][::-1], after[slice(*closing)], widths)
            if np.array_equal(ids[:first], left[1][kept:kept + first]) and np.array_equal(
                    ids[len(ids) - last:], right[1][resumed - last:resumed]):
                return left[0] + right[0], np.concatenate([left[1][:kept], ids, right[1][resumed:]])
        reach *= 2


def _stretch(part: str, whole: bool, last: bool = False) -> tuple[int, int] | None:
    """Start and end of the first (or last) word between sure cuts, on which a window must agree.

    A window that reaches the end of its side needs no agreement there."""
    if whole:
        return (len(part), len(part)) if last else (0, 0)
    cuts = [m.start() for m in SURE_CUT.finditer(part)]
    if len(cuts) < 2:
        return None
    return (cuts[-2], cuts[-1]) if last else (cuts[0], cuts[1])


def _count(ids: np.ndarray, part: str, widths: np.ndarray) -> int:
    """How many of the first ``ids`` make up ``part``."""
    size = len(part.encode())
    return int(np.searchsorted(np.cumsum(widths[ids[:size]]), size)) + 1 if size else 0


def encode_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id and ``token_ids``, the ids packed as little-endian
    unsigned 32-bit integers, four bytes a token.

    Whole texts are encoded, whatever their length. A null text is empty and gives no tokens.
    Repeated rows and null ids are kept; further columns are ignored.
    """
    @F.pandas_udf("binary")
    def encoded(texts: pd.Series) -> pd.Series:
        return pd.Series([encode_text(t or "", vocabulary).astype("<u4").tobytes() for t in texts], dtype=object)

    return docs.select(F.col(id_col), encoded(F.col(text_col)).alias("token_ids"))


def decode_documents(tokens: DataFrame, vocabulary: str, token_col: str = "token_ids", out: str = "text") -> DataFrame:
    """``tokens`` with the text its packed ids stand for; null ids give an empty text.

    Special tokens are written out, and bytes that are not valid UTF-8 become U+FFFD."""
    @F.pandas_udf("string")
    def decoded(packed: pd.Series) -> pd.Series:
        encoder = load_vocabulary(vocabulary)
        return pd.Series([encoder.decode(np.frombuffer(p or b"", "<u4").tolist()) for p in packed], dtype=object)

    return tokens.withColumn(out, decoded(F.col(token_col)))
