"""Texts that share most of their word shingles, by an exact join on PartEnum signatures.

The sets are joined in bands of similar size. Two sets of a band that are similar enough differ in at
most k shingles. The space of all shingles is cut into parts and each part into cells; then some part
holds few of the differences, and leaving the right cells out of that part leaves none. So each set
signs every part without every choice of that many cells, and two similar sets share a signature.

Sets that share one are compared in steps, so that a large group of copies costs little: first with a few
members of each group, then, where a group is not yet linked throughout, each with each. Odd counts
by region of the shingle space rule out most pairs, for large sets over more regions; the others are
compared shingle by shingle, where all sets that are to be compared with each other meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import combinations, product
from math import comb, exp, isqrt

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiegraph.operators.components import connected_components
from tiegraph.session import staged

BAND = 1.6                  # the largest set of a band is this many times the smallest
MIN_SIGNED = 3              # shingles a signature should cover, so that few unlike sets share it
SIGNATURES_AT_ONCE = 1 << 19
CROWD = 16                  # signatures found this often among those are spread over many tasks
CENTRES = 4                 # members of a group that all others are compared with first
BLOCK = 4096                # sets of one group on each side of a comparison
REGIONS = 1024              # of the shingle space; each set keeps one bit for each
PAIRS_AT_ONCE = 1 << 14     # whose odd counts over more regions are compared in one place
SHINGLES_AT_ONCE = 1 << 21  # of sets that are compared in one place

_STEP, _MIX = np.uint64(0x9E3779B97F4A7C13), np.uint64(0xBF58476D1CE4E5B9)      # odd, with well-spread bits


class _WordCodes(dict):
    """Hashes of words, kept while there are not too many."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 1 << 18:
            self.clear()
        code = self[word] = xxhash.xxh64_intdigest(word)
        return code


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _MIX
    return values ^ (values >> np.uint64(29))


def shingle_set(text: bytes | None, words: int, codes: dict[bytes, int]) -> np.ndarray:
    """Sorted 64-bit hashes of the text's distinct word shingles.

    A-Z are lower-cased and words are split at ASCII white space. A text with fewer words is one
    shingle, and one without words has none."""
    tokens = (text or b"").lower().split()
    if not tokens:
        return np.zeros(0, np.uint64)
    code = np.fromiter(map(codes.__getitem__, tokens), np.uint64, len(tokens))
    length = min(words, len(tokens))
    hashes = np.full(len(tokens) - length + 1, length, np.uint64)
    for i in range(length):
        hashes = hashes * _STEP + code[i:i + len(hashes)]
    return np.unique(_mixed(hashes))


def set_key(hashes: np.ndarray) -> int | None:
    """A 64-bit number for a set, the same for equal sets; none for the empty set."""
    digest = xxhash.xxh3_64_intdigest(hashes.tobytes())
    return digest - (digest >> 63 << 64) if len(hashes) else None


def fine_odd(hashes: np.ndarray) -> bytes | None:
    """One bit for each of at least as many regions as a large set has shingles: whether it holds an odd
    number of the set's; none for sets of up to REGIONS shingles.

    The number of regions is a power of two, and the halves of the bits add up to those for half as many."""
    if len(hashes) <= REGIONS:
        return None
    regions = 1 << (len(hashes) - 1).bit_length()
    spot = (hashes >> np.uint64(32)) & np.uint64(regions - 1)
    return np.packbits(np.bincount(spot.astype(np.int64), minlength=regions) & 1).tobytes()


def regions_apart(a: bytes, b: bytes) -> int:
    """In how many regions one set has an odd number of shingles and the other an even one."""
    short, long = sorted((np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)), key=len)
    while len(long) > len(short):
        long = long[:len(long) // 2] ^ long[len(long) // 2:]
    return int(np.bitwise_count(short ^ long).sum())


class Scheme:
    """How sets of up to ``largest`` shingles are signed so that those differing in at most ``k`` meet.

    Of the parts, at most k // (left_out + 1) hold more than ``left_out`` differences. The others are
    sound: they agree in all cells but ``left_out``. Of the possible schemes, the one with the fewest
    signatures is taken whose signatures cover ``MIN_SIGNED`` shingles each and are seldom empty: in at
    most half as many parts, at the band's mean size, as are sound for certain.
    """

    def __init__(self, largest: int, percent: int):
        self.largest, self.percent = largest, percent
        self.k = self.differences(largest)
        options = []
        for left_out in range(min(self.k, 5) + 1):
            spoilt = self.k // (left_out + 1)
            for cells, spare in product(range(left_out + 1, left_out + 5), (8, 4, 2)):
                parts, choices = spoilt + 1 + spoilt // spare, comb(cells, left_out)
                signed = largest / parts * (cells - left_out) / cells
                empty = parts * min(choices * exp(-signed * (1 + 1 / BAND) / 2), 1)
                lacking = max(MIN_SIGNED - signed, 0) + max(2 * empty - (parts - spoilt), 0)
                options.append((lacking, parts * choices, parts, cells, left_out))
        _, _, self.parts, self.cells, self.left_out = min(options)
        choices = list(combinations(range(self.cells), self.cells - self.left_out))
        self.choices = np.zeros((self.cells, len(choices)), np.uint64)
        for i, chosen in enumerate(choices):
            self.choices[list(chosen), i] = 1
        labels = np.arange(self.parts * len(choices), dtype=np.uint64).reshape(self.parts, -1)
        self.labels = _mixed(labels * _STEP + np.uint64(largest))

    def differences(self, size: int) -> int:
        """In how many shingles a set of this size can differ from a similar one of the band."""
        other = min(self.largest, size * 100 // self.percent)
        return (size + other) * (100 - self.percent) // (100 + self.percent)

    def sign(self, hashes: np.ndarray) -> np.ndarray:
        """The signatures of a set.

        Signatures that cover no shingle would join unlike sets. They are left out if there are more
        sound parts, for this set and any similar one, than parts with such signatures."""
        total = self.parts * self.cells
        place = ((hashes >> np.uint64(32)) * np.uint64(total)) >> np.uint64(32)       # rises with the hash
        counts = np.bincount(place.astype(np.int64), minlength=total)
        ends = np.cumsum(counts)
        running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes, dtype=np.uint64)])
        sums = (running[ends] - running[ends - counts]).reshape(self.parts, self.cells)
        signatures = _mixed(sums @ self.choices + self.labels)
        covers = counts.astype(np.uint64).reshape(self.parts, self.cells) @ self.choices > 0
        sound = self.parts - self.differences(len(hashes)) // (self.left_out + 1)
        if self.parts - covers.all(axis=1).sum() < sound:
            return signatures[covers]
        return signatures.ravel()


@lru_cache(maxsize=None)
def _band(number: int, percent: int) -> Scheme:
    """How the sets of a band are signed."""
    smallest = 1 if number == 0 else _band(number - 1, percent).largest + 1
    return Scheme(int(smallest * max(BAND, 100 / percent)), percent)


def signatures(hashes: np.ndarray, percent: int) -> np.ndarray:
    """All signatures of a set: those of its own band, and those of the next if a similar set may lie there."""
    if not len(hashes):
        return hashes
    number = 0
    while _band(number, percent).largest < len(hashes):
        number += 1
    schemes = [_band(number, percent)]
    if len(hashes) * 100 // percent > schemes[0].largest:
        schemes.append(_band(number + 1, percent))
    return np.concatenate([s.sign(hashes) for s in schemes if s.k] or [np.zeros(0, np.uint64)])


def _sorted_pairs(signed: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (signature, key) pairs in order, and where each signature starts. The lowest bit of
    a signature is a mark and does not tell signatures apart."""
    order = np.lexsort((keys, signed))
    signed, keys = signed[order], keys[order]
    plain = signed | np.uint64(1)
    new = np.ones(len(keys), bool)
    new[1:] = (plain[1:] != plain[:-1]) | (keys[1:] != keys[:-1])
    signed, keys, plain = signed[new], keys[new], plain[new]
    starts = np.flatnonzero(np.concatenate([np.ones(min(len(plain), 1), bool), plain[1:] != plain[:-1]]))
    return signed, keys, starts


def _packed(signed: list[np.ndarray], keys: list[np.ndarray], buckets: int) -> Iterator[dict]:
    """Signatures of many sets, packed by bucket. Frequent ones go to parts of their own, and one
    marked pair stays behind for the other tasks to find."""
    pairs, owners, starts = _sorted_pairs(np.concatenate(signed) & ~np.uint64(1), np.concatenate(keys))
    sizes = np.diff(np.append(starts, len(pairs)))
    crowded = np.repeat(sizes >= CROWD, sizes)
    if crowded.any():
        yield {"bucket": int(pairs[0] % np.uint64(buckets)), "part": 1 + int(owners[0]) % 1024,
               "signatures": pairs[crowded].tobytes(), "keys": owners[crowded].tobytes()}
        first = np.zeros(len(pairs), bool)
        first[starts[sizes >= CROWD]] = True
        pairs = np.where(first, pairs | np.uint64(1), pairs)
        pairs, owners = pairs[first | ~crowded], owners[first | ~crowded]
    bucket = ((pairs >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    for number in np.unique(bucket):
        low, high = np.searchsorted(bucket, [number, number + np.uint64(1)])
        yield {"bucket": int(number), "part": 0, "signatures": pairs[low:high].tobytes(),
               "keys": owners[low:high].tobytes()}


def _shared(packed: pd.DataFrame) -> pd.DataFrame:
    """Groups of sets that share a signature; sets that share several form one group."""
    signed = np.frombuffer(b"".join(packed["signatures"]), np.uint64)
    keys = np.frombuffer(b"".join(packed["keys"]), np.int64)
    if packed["part"].iloc[0]:
        return pd.DataFrame({"group": (signed | np.uint64(1)).view(np.int64), "key": keys})
    signed, keys, starts = _sorted_pairs(signed, keys)
    sizes = np.diff(np.append(starts, len(keys)))
    crowded = np.bitwise_or.reduceat(signed & np.uint64(1), starts) > 0
    alike = np.add.reduceat(_mixed(keys.view(np.uint64) * _STEP), starts)
    names = np.where(crowded, signed[starts] | np.uint64(1), alike & ~np.uint64(1))
    kept = np.zeros(len(starts), bool)
    kept[np.unique(names, return_index=True)[1]] = True
    kept &= (sizes > 1) | crowded
    rows = np.repeat(kept, sizes)
    return pd.DataFrame({"group": np.repeat(names, sizes)[rows].view(np.int64), "key": keys[rows]})


def groups_by_signature(docs: DataFrame, text: str, words: int, percent: int, shingles: int) -> DataFrame:
    """``group`` and ``key``: sets that share a signature, for a corpus of ``shingles`` shingles in all."""
    buckets = 1 + shingles // SIGNATURES_AT_ONCE // 2          # a shingle gives about half a signature

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes, signed, keys, waiting = _WordCodes(), [], [], 0
        for batch in batches:
            for value in batch["text"]:
                hashes = shingle_set(value, words, codes)
                new = signatures(hashes, percent)
                if len(new):
                    signed.append(new)
                    keys.append(np.full(len(new), set_key(hashes), np.int64))
                    waiting += len(new)
                if waiting >= SIGNATURES_AT_ONCE:
                    yield pd.DataFrame(_packed(signed, keys, buckets))
                    signed, keys, waiting = [], [], 0
        if waiting:
            yield pd.DataFrame(_packed(signed, keys, buckets))

    packed = docs.select(F.col(text).cast("binary").alias("text")).mapInPandas(
        sign, "bucket int, part int, signatures binary, keys binary")
    return packed.groupBy("bucket", "part").applyInPandas(_shared, "group long, key long").distinct()


def _near(odd_a: Column, odd_b: Column, sizes: tuple[Column, Column], percent: int) -> Column:
    """Whether two sets may be similar: their sizes leave room for it, and few enough regions hold an odd
    number of one set's shingles and an even one of the other's, since the sets differ in each of those."""
    apart = reduce(Column.__add__, [F.bit_count(odd_a[i].bitwiseXOR(odd_b[i])) for i in range(REGIONS // 64)])
    return ((F.least(*sizes) * 100 >= F.greatest(*sizes) * percent)
            & (apart * (100 + percent) <= (sizes[0] + sizes[1]) * (100 - percent)))


def similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                  percent: int = 80) -> DataFrame:
    """Classes of texts linked, directly or through others, by a Jaccard similarity of at least ``percent``.

    The similarity is that of the texts' sets of distinct ``words``-word shingles. Returns one row per
    row of ``docs``: the id, ``n_shingles`` and ``component_id``, the smallest id in the class. Texts
    without words, null ones included, have no shingles and are a class of their own. Repeated rows come
    back as often as they were given; a null id keeps its row and never names a class with another id in
    it. Further columns of ``docs`` are ignored; an empty table gives no rows.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    @F.pandas_udf("key long, size long, odd array<long>, fine binary")
    def described(texts: pd.Series) -> pd.DataFrame:
        codes, keys, rows = _WordCodes(), [], []
        for value in texts:
            hashes = shingle_set(value, words, codes)
            counts = np.bincount((hashes >> np.uint64(54)).astype(np.int64), minlength=REGIONS)
            keys.append(set_key(hashes))
            rows.append((len(hashes), np.packbits(counts & 1).view(np.int64), fine_odd(hashes)))
        out = pd.DataFrame(rows, columns=["size", "odd", "fine"])
        out.insert(0, "key", pd.array(keys, "Int64"))           # by itself, as nulls would turn it into floats
        return out

    sets = staged(source.select("id", described(F.col("text").cast("binary")).alias("set")).select("id", "set.*"),
                  "shingle_sets")
    distinct = staged(sets.where("key IS NOT NULL").groupBy("key").agg(
        F.min("id").alias("first_id"), F.first(F.struct("size", "odd")).alias("set"), F.first("fine").alias("fine")),
        "distinct_sets")
    shingles = distinct.agg(F.sum("set.size")).first()[0] or 0
    groups = staged(groups_by_signature(source, "text", words, percent, shingles), "signature_groups")

    orders = [F.xxhash64("key", F.lit(i)) for i in range(CENTRES // 2)]
    centres = groups.groupBy("group").agg(F.array(*[by("key", order) for order in orders for by in (F.min_by, F.max_by)])
                                          .alias("centres"))
    stars = _ordered(groups.join(centres, "group").select(F.col("key").alias("a"), F.explode("centres").alias("b")))
    links = staged(_confirmed(source, distinct, _plausible(stars, distinct, percent), words, percent), "set_links")
    parts = connected_components(links, "a", "b")
    rest = staged(_unlinked(groups, distinct, parts, percent), "unlinked_sets")
    if not rest.isEmpty():
        links = links.unionByName(_confirmed(source, distinct, rest, words, percent))
        parts = connected_components(links, "a", "b")

    rooted = distinct.join(parts, F.col("key") == F.col("node"), "left").select(
        "key", "first_id", F.coalesce("component", "key").alias("root"))
    classes = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = staged(rooted.join(classes, "root").select("key", "component_id"), "set_classes")
    return sets.join(named, "key", "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
        F.when(F.col("key").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"))


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _unlinked(groups: DataFrame, distinct: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """Plausible pairs of sets that share a signature and are in different components.

    A large group is compared in blocks. Its members bring all their odd counts, so that the pairs of
    a crowd are ruled out where they meet: their number grows with the square of the crowd."""
    known = distinct.join(parts, F.col("key") == F.col("node"), "left").select(
        "key", F.coalesce("component", "key").alias("component"), "set.size", "set.odd")
    placed = groups.join(known, "key")
    open_groups = placed.groupBy("group").agg(
        F.count("*").alias("members"), F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    left = staged(placed.join(open_groups.select("group", F.ceil(F.col("members") / BLOCK).cast("int").alias("blocks")),
                              "group"), "open_groups")
    own, every = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    columns = ["group", "key", "component", "size", "odd"]
    rows = left.select(*columns, own.alias("row"), every.alias("col")).alias("r")
    cols = left.select(*columns, every.alias("row"), own.alias("col")).alias("c")
    met = [F.col(f"r.{c}") == F.col(f"c.{c}") for c in ("group", "row", "col")]
    near = _near(F.col("r.odd"), F.col("c.odd"), (F.col("r.size"), F.col("c.size")), percent)
    return rows.join(cols, [*met, F.col("r.component") < F.col("c.component"), near]).select(
        F.least("r.key", "c.key").alias("a"), F.greatest("r.key", "c.key").alias("b")).distinct()


def _plausible(pairs: DataFrame, distinct: DataFrame, percent: int) -> DataFrame:
    """The pairs that sizes and odd counts by region do not rule out."""
    for end in ("a", "b"):
        pairs = pairs.join(distinct.select(F.col("key").alias(end), F.col("set").alias(f"set_{end}")), end)
    near = _near(F.col("set_a.odd"), F.col("set_b.odd"), (F.col("set_a.size"), F.col("set_b.size")), percent)
    return pairs.where(near).select("a", "b")


def _finely_plausible(pairs: DataFrame, distinct: DataFrame, percent: int) -> DataFrame:
    """The pairs that odd counts over more regions do not rule out either.

    Large sets fill REGIONS so densely that unlike ones seem near. Pairs are dealt into squares of
    blocks, so that the counts of a set travel to few places, however many pairs it is in."""
    def near(pairs: pd.DataFrame, sets: pd.DataFrame) -> pd.DataFrame:
        found = dict(zip(sets["key"], zip(sets["size"], sets["fine"])))
        kept = []
        for a, b in zip(pairs["a"], pairs["b"]):
            if a in found and b in found:
                (size_a, fine_a), (size_b, fine_b) = found[a], found[b]
                kept.append(regions_apart(fine_a, fine_b) * (100 + percent) <= (size_a + size_b) * (100 - percent))
            else:
                kept.append(True)
        return pairs.loc[np.array(kept, bool), ["a", "b"]]

    blocks = 1 + isqrt(pairs.count() // PAIRS_AT_ONCE)
    row, col = (F.pmod(F.xxhash64(end), F.lit(blocks)) for end in ("a", "b"))
    dealt = pairs.select((row * blocks + col).alias("square"), "a", "b")
    visits = dealt.select(F.col("square").alias("at"), F.explode(F.array("a", "b")).alias("key")).distinct()
    counts = distinct.where("fine IS NOT NULL").select("key", "set.size", "fine").join(visits, "key")
    return dealt.groupBy("square").cogroup(counts.groupBy("at")).applyInPandas(near, "a long, b long")


def _confirmed(source: DataFrame, distinct: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose shingles, compared one by one, are similar enough."""
    @F.pandas_udf("key long, shingles array<long>")
    def listed(texts: pd.Series) -> pd.DataFrame:
        codes, keys, shingles = _WordCodes(), [], []
        for value in texts:
            hashes = shingle_set(value, words, codes)
            keys.append(set_key(hashes))
            shingles.append(hashes.view(np.int64))
        return pd.DataFrame({"key": pd.array(keys, "Int64"), "shingles": shingles})

    listed = listed.asNondeterministic()        # or Spark lists all texts to test the key before it joins
    def similar(pairs: pd.DataFrame, sets: pd.DataFrame) -> pd.DataFrame:
        found = dict(zip(sets["key"], sets["shingles"]))
        kept = []
        for a, b in zip(pairs["a"], pairs["b"]):
            common = len(np.intersect1d(found[a], found[b], assume_unique=True))
            kept.append(common * (100 + percent) >= (len(found[a]) + len(found[b])) * percent)
        return pairs.loc[kept, ["a", "b"]]

    pairs = staged(_finely_plausible(staged(pairs, "near_pairs"), distinct, percent), "set_pairs")
    pairs = staged(_placed(pairs, distinct), "placed_pairs")
    visits = pairs.select("place", F.explode(F.array("a", "b")).alias("key")).distinct()
    wanted = staged(distinct.join(visits, "key").select("key", "first_id", "place"), "compared_sets")
    texts = source.join(wanted.select("first_id").distinct(), F.col("id").eqNullSafe(F.col("first_id")), "left_semi")
    sets = texts.select(listed(F.col("text").cast("binary")).alias("set")).select("set.*").dropDuplicates(["key"]).join(
        wanted.select("key", "place"), "key")
    return pairs.groupBy("place").cogroup(sets.groupBy("place")).applyInPandas(similar, "a long, b long")


def _placed(pairs: DataFrame, distinct: DataFrame) -> DataFrame:
    """``pairs`` with the ``place`` where each is compared.

    Sets that pairs connect share a place, so that their shingles travel once and not with every pair.
    Where they are too many for one place, they are dealt into blocks, and each two blocks have a place."""
    parts = staged(connected_components(pairs, "a", "b"), "compared_parts")
    sizes = distinct.join(parts, F.col("key") == F.col("node")).groupBy("component").agg(F.sum("set.size").alias("size"))
    sizes = staged(sizes.withColumn("blocks", F.ceil(F.col("size") / SHINGLES_AT_ONCE)), "compared_sizes")
    places = 1 + (sizes.agg(F.sum(F.col("size") * F.col("blocks"))).first()[0] or 0) // SHINGLES_AT_ONCE
    large = F.broadcast(sizes.where("blocks > 1").select("component", "blocks"))        # few, as each fills a place
    blocks = [F.pmod(F.xxhash64(end), F.coalesce("blocks", F.lit(1))) for end in ("a", "b")]
    spot = F.xxhash64("component", F.least(*blocks), F.greatest(*blocks))
    return pairs.join(parts, F.col("a") == F.col("node")).join(large, "component", "left").select(
        F.pmod(spot, F.lit(places)).alias("place"), "a", "b")
