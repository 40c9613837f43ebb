"""Near-duplicate texts by SimHash, with candidates pruned on a ring of bit segments.

A 64-bit fingerprint is cut into four segments on a ring. If two fingerprints differ in at
most three bits, some segment starts a chain whose summed differences never exceed the
chain's proportional share of the three bits: 0 after one segment, 1 after two, 2 after three.
The first two conditions form the join key, the third prunes what the key lets through, and
only then are all 64 bits compared.
"""

from __future__ import annotations


import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiegraph.operators.components import connected_components
from tiegraph.session import staged

SEGMENT_BITS = 16
SEGMENTS = 4
MAX_BITS = 3          # the chain conditions in this module hold for up to three differing bits
CROWD = 64            # keys held by more fingerprints than this are compared in blocks
BLOCK = 4096          # fingerprints of one key on each side of a block comparison
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, words: int) -> int:
    """The SimHash of the text's word shingles as a signed 64-bit integer; 0 without words.

    A-Z are lower-cased and words are split at ASCII white space. Repeated shingles count
    each time, and a text with fewer words is one shingle. A bit is set if more than half of
    the shingles' XXH64 values (seed 42) have it.
    """
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32).tolist()
    starts = [0, *[g + 1 for g in gaps]]
    ends = [*gaps, len(joined)][min(words, len(tokens)) - 1:]
    counts = np.zeros(64, np.int64)
    for at in range(0, len(ends), HASHES_AT_ONCE):
        hashes = [xxhash.xxh64_intdigest(joined[s:e], 42)
                  for s, e in zip(starts[at:at + HASHES_AT_ONCE], ends[at:at + HASHES_AT_ONCE])]
        octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(ends), bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, text: str, words: int, out: str = "fingerprint") -> DataFrame:
    """``docs`` with the SimHash of its ``text`` column (a null text counts as empty)."""
    @F.pandas_udf("long")
    def of_batch(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    return docs.withColumn(out, of_batch(F.col(text).cast("binary")))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = 3, max_bits: int = 3) -> DataFrame:
    """Classes of texts whose fingerprints are linked, directly or through others.

    Returns one row per row of ``docs``: the id, ``fingerprint`` (long) and ``component_id``,
    the smallest id in the class. Equal texts share a fingerprint and are compared once.
    Texts without words have fingerprint 0 and link like any other. Repeated rows come back
    as often as they were given; a null id keeps its row and never names a class with
    another id in it. Further columns of ``docs`` are ignored; an empty table gives no rows.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be between 0 and {MAX_BITS}")
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    prints = staged(with_fingerprint(source, "text", words).select("id", "fingerprint"), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    parts = connected_components(link_fingerprints(distinct.select("fingerprint"), max_bits), "a", "b")
    rooted = distinct.join(parts, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root"))
    classes = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = staged(rooted.join(classes, "root").select("fingerprint", "component_id"), "fingerprint_classes")
    return prints.join(named, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def link_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that join the same classes as all pairs within ``max_bits`` would.

    ``prints`` holds distinct fingerprints. Each is filed once per ring position under its
    first two segments. A one-bit difference in the second segment changes the parity of its
    bits, so only fingerprints of odd parity also look under the sixteen neighbouring keys.
    Crowded keys, such as a large group of near copies, are compared in blocks over many
    tasks, and each block returns a spanning forest, never all its pairs.
    """
    turns = F.explode(F.array(*[
        F.struct(F.lit(i).alias("turn"), _rotated(F.col("fingerprint"), i * SEGMENT_BITS).alias("ring"))
        for i in range(SEGMENTS)]))
    rings = prints.select(turns.alias("r")).select("r.*")
    head = F.shiftrightunsigned("ring", 32)
    odd = F.bit_count(head.bitwiseAND(F.lit(0xFFFF))) % 2 == 1
    flips = F.array(F.lit(0).cast("long"), *[F.lit(1 << b).cast("long") for b in range(SEGMENT_BITS)])
    filed = rings.select(
        "turn", "ring", F.explode(F.when(odd, flips).otherwise(F.slice(flips, 1, 1))).alias("flip")).select(
        (head.bitwiseXOR(F.col("flip")) * SEGMENTS + F.col("turn")).alias("key"), "ring",
        (F.col("flip") == 0).alias("own"))
    crowds = filed.groupBy("key").agg(F.count_if("own").alias("owners"), F.count("*").alias("seekers")).where(
        F.col("owners") > CROWD)
    # Spark takes the exploded rows for as few as the fingerprints, so without the hints it may broadcast them.
    placed = filed.hint("merge").join(crowds, "key", "left")

    quiet = placed.where(F.col("owners").isNull()).hint("merge")
    near = _chain_holds(F.col("o.ring"), F.col("s.ring"), max_bits)
    pairs = quiet.where("own").alias("o").join(quiet.alias("s"), F.col("o.key") == F.col("s.key")).where(
        near & (~F.col("s.own") | (F.col("o.ring") < F.col("s.ring")))).select(
        F.col("o.key").alias("key"), F.col("o.ring").alias("x"), F.col("s.ring").alias("y"))

    rows = F.ceil(F.col("owners") / BLOCK).cast("int")
    cols = F.ceil(F.col("seekers") / BLOCK).cast("int")
    spot = F.xxhash64("ring")
    busy = placed.where(F.col("owners").isNotNull())
    owners = busy.where("own").select(
        "key", "ring", "own", F.pmod(spot, rows).cast("int").alias("row"),
        F.explode(F.sequence(F.lit(0), cols - 1)).alias("col"))
    seekers = busy.select(
        "key", "ring", F.lit(False).alias("own"), F.explode(F.sequence(F.lit(0), rows - 1)).alias("row"),
        F.pmod(spot, cols).cast("int").alias("col"))
    forests = owners.unionByName(seekers).groupBy("key", "row", "col").applyInPandas(
        lambda block: _spanning_forest(block, max_bits), "key long, x long, y long")
    turn = (F.col("key") % SEGMENTS).cast("int")
    back = (SEGMENTS - turn) * SEGMENT_BITS % 64
    return pairs.unionByName(forests).select(
        _rotated(F.col("x"), back).alias("a"), _rotated(F.col("y"), back).alias("b"))


def _rotated(value: Column, bits: int | Column) -> Column:
    """``value`` turned left by ``bits`` of its 64 bits."""
    bits = F.lit(bits) if isinstance(bits, int) else bits
    return F.call_function("shiftleft", value, bits).bitwiseOR(
        F.when(bits == 0, F.lit(0).cast("long")).otherwise(
            F.call_function("shiftrightunsigned", value, F.lit(64) - bits)))


def _chain_holds(a: Column, b: Column, max_bits: int) -> Column:
    """Whether the third link of the chain and then all 64 bits stay within their budgets."""
    differing = a.bitwiseXOR(b)
    third = F.bit_count(F.shiftrightunsigned(differing, SEGMENT_BITS)) <= max_bits * 3 // SEGMENTS
    return third & (F.bit_count(differing) <= max_bits)


def _spanning_forest(block: pd.DataFrame, max_bits: int) -> pd.DataFrame:
    """Links that connect everything the block's close pairs connect, at most one per row."""
    own = block["own"].to_numpy()
    rings = block["ring"].to_numpy().view(np.uint64)
    owners, seekers = rings[own], rings[~own]
    tree = np.arange(len(seekers))               # the tree each seeker belongs to so far
    links = []
    for ring in owners:
        differing = seekers ^ ring
        close = np.bitwise_count(differing >> np.uint64(SEGMENT_BITS)) <= max_bits * 3 // SEGMENTS
        close &= np.bitwise_count(differing) <= max_bits
        met, first = np.unique(tree[close], return_index=True)
        if len(met):
            links += [(ring, s) for s in seekers[np.flatnonzero(close)[first]] if s != ring]
            if len(met) > 1:
                tree[np.isin(tree, met)] = met[0]
    pairs = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
    return pd.DataFrame({"key": np.full(len(pairs), block["key"].iloc[0]), "x": pairs[:, 0], "y": pairs[:, 1]})
