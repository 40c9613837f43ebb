"""Fill-in-the-middle training examples: texts cut in three, with the middle moved to the end.

A text is held as fixed blocks of its UTF-8 bytes. A Fenwick tree over the blocks stores how many
units (code points, words, lines) and how many code points start in each. A cut after a number of
units is found by descending the tree to the block that holds it; only that block is searched.
"""

from __future__ import annotations

import re
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 4096
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"


class BlockCounts:
    """Units and code points of a text by block, in a Fenwick tree.

    ``unit`` is a regular expression over the text's UTF-8 bytes, matched left to right; without
    it, every code point is a unit. Empty matches count for nothing.
    """

    def __init__(self, text: bytes, unit: re.Pattern[bytes] | None = None):
        self.text, self.unit = text, unit
        self.leads = (np.frombuffer(text, np.uint8) & 0xC0) != 0x80          # bytes that start a code point
        edges = np.arange(0, len(text), BLOCK)
        points = np.add.reduceat(self.leads, edges, dtype=np.int64) if len(text) else np.zeros(0, np.int64)
        units = points
        if unit:
            units, self.first = np.zeros_like(points), {}
            for match in unit.finditer(text):
                if match.end() > match.start():
                    units[match.start() // BLOCK] += 1
                    self.first.setdefault(match.start() // BLOCK, match.start())
        self.n_units = int(units.sum())
        totals = np.cumsum(np.column_stack([units, points]), axis=0)
        totals = np.vstack([np.zeros((1, 2), np.int64), totals])
        nodes = np.arange(len(totals))
        self.tree = (totals - totals[nodes - (nodes & -nodes)]).tolist()

    def cut(self, units: int) -> tuple[int, int]:
        """Where the text is cut after ``units`` units: the byte offset and the code points before it.

        The cut stands before the next unit, so what lies between two units stays with the first."""
        if units == 0:
            return 0, 0
        if units >= self.n_units:
            return len(self.text), int(self.leads.sum())
        block, points = 0, 0
        for bit in reversed(range(len(self.tree).bit_length())):
            node = block + (1 << bit)
            if node < len(self.tree) and self.tree[node][0] <= units:
                block = node
                units -= self.tree[node][0]
                points += self.tree[node][1]
        start = block * BLOCK
        if self.unit:
            found = (m.start() for m in self.unit.finditer(self.text, self.first[block]) if m.end() > m.start())
            at = next(islice(found, units, None))
        else:
            at = start + int(np.flatnonzero(self.leads[start:start + BLOCK])[units])
        return at, points + int(self.leads[start:at].sum())


def draws(key: Column, seed: int) -> list[Column]:
    """Four reproducible numbers below 2**32 for a row's key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def infilling_examples(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", unit: str | None = None,
                       seed: int = 1, cut_percent: int = 90, suffix_first_percent: int = 20) -> DataFrame:
    """One training example per row of ``docs``: the id, ``n_units``, ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output``.

    Two unit boundaries, drawn from the id and ``seed``, cut the text into prefix, middle and
    suffix. Form 'psm' gives them as ``<P>prefix<S>suffix<M>middle``; ``suffix_first_percent`` of
    the ids give 'spm', ``<S>suffix<P>prefix<M>middle``. The text stays as it is (form 'plain', no
    lengths) for the ids beyond ``cut_percent``, if it is empty or null, and if it contains one of
    the three markers, since it could not be restored. Rows with equal ids are cut after the same
    draws; a null id counts as an empty one. Further columns of ``docs`` are ignored.
    """
    pattern = re.compile(unit.encode(), re.DOTALL) if unit else None

    @F.pandas_udf("n_units long, form string, prefix_chars long, middle_chars long, output binary")
    def example(texts: pd.Series, first: pd.Series, second: pd.Series, whole: pd.Series,
                suffix_first: pd.Series) -> pd.DataFrame:
        rows = []
        for text, a, b, plain, turned in zip(texts, first, second, whole, suffix_first):
            counts = BlockCounts(text, pattern)
            if plain or not text or any(marker in text for marker in (PREFIX, SUFFIX, MIDDLE)):
                rows.append((counts.n_units, "plain", None, None, text))
                continue
            ends = sorted((a % (counts.n_units + 1), b % (counts.n_units + 1)))
            (start, before), (end, until) = (counts.cut(n) for n in ends)
            prefix, middle, suffix = text[:start], text[start:end], text[end:]
            parts = [SUFFIX, suffix, PREFIX, prefix] if turned else [PREFIX, prefix, SUFFIX, suffix]
            rows.append((counts.n_units, "spm" if turned else "psm", before, until - before,
                         b"".join([*parts, MIDDLE, middle])))
        out = pd.DataFrame(rows, columns=["n_units", "form", "prefix_chars", "middle_chars", "output"])
        return out.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    h1, h2, h3, h4 = draws(F.col(id_col), seed)
    made = docs.select(F.col(id_col).alias("id"), example(
        F.coalesce(F.col(text_col), F.lit("")).cast("binary"), h1, h2, h3 % 100 >= cut_percent,
        h4 % 100 < suffix_first_percent).alias("made"))
    return made.select(F.col("id").alias(id_col), "made.n_units", "made.form", "made.prefix_chars",
                       "made.middle_chars", F.col("made.output").cast("string").alias("output"))


def restore_text(output: Column, form: Column) -> Column:
    """The exact text an example was made from."""
    @F.pandas_udf("binary")
    def restored(outputs: pd.Series, forms: pd.Series) -> pd.Series:
        return pd.Series([_joined(o, f) for o, f in zip(outputs, forms)], dtype=object)

    return restored(output.cast("binary"), form).cast("string")


def _joined(output: bytes, form: str) -> bytes:
    if form == "plain":
        return output
    first, _, rest = output[len(PREFIX):].partition(SUFFIX if form == "psm" else PREFIX)
    second, _, middle = rest.partition(MIDDLE)
    prefix, suffix = (first, second) if form == "psm" else (second, first)
    return prefix + middle + suffix
