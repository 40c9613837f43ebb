"""Benchmark passages in texts, exact or slightly changed, by counting shared character q-grams.

If a stretch of text differs from an item of m characters by at most e edits, the two share at
least m + 1 - q(e + 1) q-grams, all within e neighbouring diagonals (position in the text minus
position in the item). Overlapping bands of diagonals that reach this count are aligned within
the band, and those within the edit budget are reported.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Q = 8
EDIT_SHARE = 0.1
ITEM_CHARS = 1 << 24            # benchmark characters held by a task at once
TEXT_CHARS = 1 << 20            # document characters compared at once
SLOT_BITS = 22
MIX = np.uint32(0x9E3779B1)     # an odd multiplier that spreads character codes


@dataclass(frozen=True)
class ItemIndex:
    """Normalized benchmark items with their budgets, and the places of every hashed q-gram."""
    items: list[np.ndarray]
    lengths: np.ndarray
    budgets: np.ndarray         # edits allowed
    needed: np.ndarray          # shared q-grams a band must hold
    first: np.ndarray           # start of each hash slot in the two arrays below
    item_of: np.ndarray
    place_of: np.ndarray


def characters(text: str | None) -> np.ndarray:
    """The text's lower-case characters as numbers, white space reduced to single spaces."""
    return np.frombuffer(" ".join((text or "").lower().split()).encode("utf-32-le"), np.uint32)


def gram_slots(codes: np.ndarray) -> np.ndarray:
    """A hash slot for the q-gram at each position, built by joining halves of 1, 2 and 4 characters."""
    grams, factor = codes, int(MIX)
    for width in (1, 2, 4):
        grams = grams[:-width] * np.uint32(factor) + grams[width:]
        factor = factor * factor % (1 << 32)
    return (grams * MIX) >> np.uint32(32 - SLOT_BITS)


def index_items(texts: list[str | None], edit_share: float) -> ItemIndex:
    """Items shorter than a q-gram cannot be found and have no places in the index."""
    items = [characters(t) for t in texts]
    lengths = np.array([len(i) for i in items])
    # Short items get fewer edits, so that some shared q-gram is always required.
    budgets = np.clip(np.floor(lengths * edit_share), 0, np.maximum(lengths // Q - 1, 0)).astype(int)
    grams = [gram_slots(i) if len(i) >= Q else np.array([], np.uint32) for i in items]
    slots = np.concatenate(grams) if grams else np.array([], np.uint32)
    order = np.argsort(slots, kind="stable")
    sizes = [len(g) for g in grams]
    return ItemIndex(items, lengths, budgets, lengths + 1 - Q * (budgets + 1),
                     np.searchsorted(slots[order], np.arange((1 << SLOT_BITS) + 1)).astype(np.int32),
                     np.repeat(np.arange(len(items)), sizes)[order],
                     np.concatenate([np.arange(n) for n in sizes] or [[]]).astype(int)[order])


def candidate_bands(codes: np.ndarray, index: ItemIndex) -> tuple[np.ndarray, np.ndarray]:
    """Items and first diagonals of the bands that share enough q-grams with the text."""
    slots = gram_slots(codes)
    at = np.flatnonzero((index.first[1:] > index.first[:-1])[slots])
    begin, count = index.first[slots[at]], np.diff(index.first)[slots[at]]
    shared = np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())
    item = index.item_of[shared]
    diagonal = np.repeat(at, count) - index.place_of[shared]
    width = index.budgets[item] + 1
    band = diagonal // width
    # A band is two widths wide, so each hit lies in two bands.
    keys, hits = np.unique(np.concatenate([band, band - 1]) * len(index.items) + np.tile(item, 2), return_counts=True)
    item, band = keys % len(index.items), keys // len(index.items)
    enough = hits >= index.needed[item]
    return item[enough], (band * (index.budgets[item] + 1))[enough]


def align_bands(codes: np.ndarray, index: ItemIndex, item: np.ndarray, diagonal: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewest edits turning each item into some stretch of text within its band, and where that ends.

    All bands advance together, one item character a step; a band keeps one cost per diagonal."""
    width = 2 * (int(index.budgets[item].max()) + 1)
    longest = int(index.lengths[item].max())
    letters = np.zeros((len(item), longest), np.uint32)
    for row, i in enumerate(item):
        letters[row, :index.lengths[i]] = index.items[i]
    padded = np.concatenate([np.zeros(longest + width, np.uint32), codes, np.zeros(longest + width, np.uint32)])
    steps = np.arange(width)
    inside = steps < 2 * (index.budgets[item, None] + 1)
    places = diagonal[:, None] + longest + width + steps
    costs = np.where(inside, 0, longest)
    edits, ends = np.zeros(len(item), int), np.zeros(len(item), int)
    for step in range(longest):
        kept = costs + (padded[places + step] != letters[:, step, None])
        kept[:, :-1] = np.minimum(kept[:, :-1], costs[:, 1:] + 1)
        costs = np.where(inside, np.minimum.accumulate(kept - steps, axis=1) + steps, longest)
        done = np.flatnonzero(index.lengths[item] == step + 1)
        edits[done] = costs[done].min(axis=1)
        ends[done] = diagonal[done] + costs[done].argmin(axis=1) + step + 1
    return edits, ends


def find_items(texts: list[str | None], index: ItemIndex) -> Iterator[tuple[int, int, int, int]]:
    """(text number, item number, edits, end) of every item found; per text and item, the closest.

    Texts are laid end to end, with gaps no alignment can cross, and compared in stretches of
    bounded size; longer texts are cut with an overlap that holds any item."""
    if not len(index.item_of):
        return
    gap = int(index.budgets.max()) + Q
    overlap = int(index.lengths.max()) + gap
    best: dict[tuple[int, int], tuple[int, int]] = {}
    for codes, starts, numbers, offsets in _stretches(texts, gap, overlap):
        if len(codes) < Q:
            continue
        item, diagonal = candidate_bands(codes, index)
        if not len(item):
            continue
        edits, ends = align_bands(codes, index, item, diagonal)
        close = edits <= index.budgets[item]
        for i, cost, end in zip(item[close], edits[close], ends[close]):
            part = int(np.searchsorted(starts, end - 1, "right")) - 1
            found = (int(cost), int(end - starts[part] + offsets[part]))
            key = (numbers[part], int(i))
            best[key] = min(best.get(key, found), found)
    yield from ((number, item, *found) for (number, item), found in sorted(best.items()))


def _stretches(texts: list[str | None], gap: int, overlap: int) -> Iterator[tuple]:
    """Joined character codes, the start of each part in them, its text number and offset in the text."""
    parts: list[tuple[int, int, np.ndarray]] = []
    size = 0
    for number, text in enumerate(texts):
        codes = characters(text)
        for offset in range(0, max(len(codes) - overlap, 1), TEXT_CHARS):
            parts.append((number, offset, codes[offset:offset + TEXT_CHARS + overlap]))
            size += len(parts[-1][2]) + gap
            if size >= TEXT_CHARS:
                yield _joined(parts, gap)
                parts, size = [], 0
    if parts:
        yield _joined(parts, gap)


def _joined(parts: list[tuple[int, int, np.ndarray]], gap: int) -> tuple:
    space = np.zeros(gap, np.uint32)
    starts = np.cumsum([0, *[len(codes) + gap for _, _, codes in parts]])[:-1]
    return (np.concatenate([x for _, _, codes in parts for x in (codes, space)]), starts,
            [number for number, _, _ in parts], [offset for _, offset, _ in parts])


def with_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", out: str = "passages",
                            item_col: str = "item_id", item_text_col: str = "text",
                            edit_share: float = EDIT_SHARE) -> DataFrame:
    """``docs`` with the benchmark items its texts contain: ``item``, ``edits`` and ``end``, the
    character of the normalized text after the passage.

    Upper case and white space do not count. An item is found if it appears whole with at most
    ``edit_share`` of its characters inserted, dropped or replaced. Tasks hold the benchmark in
    blocks of a fixed size, so it may grow beyond one machine's memory; documents are compared
    where they are and never shuffled. Null and empty texts contain nothing, items that are
    null, empty or shorter than eight characters are never found, equal items are each
    reported, and repeated documents are each searched. A column named ``out`` is replaced.
    """
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).where(
        F.length("text") >= Q)
    blocks = int((items.agg(F.sum(F.length("text"))).first()[0] or 0) // ITEM_CHARS) + 1
    kind = benchmark.schema[item_col].dataType.simpleString()
    found = [_search(items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).toPandas(),
                     kind, edit_share)(F.col(text_col)) for block in range(blocks)]
    return docs.withColumn(out, F.concat(*found))


def _search(items: pd.DataFrame, kind: str, edit_share: float):
    """A column function that finds one block of items; tasks build its index once per batch stream."""
    names, texts = items["item"].tolist(), items["text"].tolist()

    @F.pandas_udf(f"array<struct<item:{kind},edits:int,end:bigint>>")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = index_items(texts, edit_share)
        for batch in batches:
            rows = [[] for _ in range(len(batch))]
            for number, item, edits, end in find_items(batch.tolist(), index):
                rows[number].append({"item": names[item], "edits": edits, "end": end})
            yield pd.Series(rows, dtype=object)
    return search
