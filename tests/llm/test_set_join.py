"""The set-similarity join against brute-force comparison of all pairs. All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.test_components import plain_components
from tiegraph.llm import set_join


def plain_set(text, words=5):
    tokens = [t for t in "".join(c.lower() if "A" <= c <= "Z" else " " if c in "\t\n\x0b\x0c\r" else c
                                 for c in text or "").split(" ") if t]
    return {tuple(tokens[i:i + words]) for i in range(max(len(tokens) - words + 1, 1))} if tokens else set()


def plain_classes(rows, percent=80):
    """Component of each distinct shingle set, by comparing all pairs."""
    sets = sorted({frozenset(plain_set(t)) for _, t in rows} - {frozenset()}, key=lambda s: sorted(s))
    links = [(i, j) for j in range(len(sets)) for i in range(j)
             if 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    parts = plain_components(links)
    return {s: parts.get(i, i) for i, s in enumerate(sets)}


def expected(rows):
    classes = plain_classes(rows)
    least = {}
    for i, text in rows:
        part = classes.get(frozenset(plain_set(text)))
        if i is not None and part is not None:
            least[part] = min(i, least.get(part, i))
    return sorted((repr(i), len(plain_set(t)), repr(least.get(classes[frozenset(plain_set(t))]) if plain_set(t) else i))
                  for i, t in rows)


def check(spark, rows):
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, key int, component string")
    got = set_join.similar_texts(docs).collect()
    assert sorted((repr(r.doc_id), r.n_shingles, repr(r.component_id)) for r in got) == expected(rows)


def changed(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        at = rng.randrange(len(words))
        words[at:at + rng.randint(0, 1)] = [f"new{rng.randrange(10**6)}"] * rng.randint(0, 2)
    return words


def test_shingles_follow_their_definition():
    codes = set_join._WordCodes()
    for text in ["", None, " \n", "one", "a b c d", "A b\tc\nd É e\x1c f", "w " * 50, "w w w w x " * 9]:
        got = set_join.shingle_set(text.encode() if text is not None else None, 5, codes)
        assert len(got) == len(plain_set(text)) and (np.diff(got) > 0).all() if len(got) else not plain_set(text)
    same = [set_join.shingle_set(t, 5, codes).tolist() for t in (b"a b c d e f", b"A  b c\td e f ")]
    assert same[0] == same[1]


@pytest.mark.parametrize("percent", [60, 80, 95])
def test_similar_sets_share_a_signature(percent):
    """For sets of all sizes, at exactly the least similarity and at the greatest difference in size."""
    rng = np.random.default_rng(percent)
    for size in [*range(1, 60), 75, 100, 250, 900, 4000]:
        for _ in range(6):
            pool = rng.integers(0, 1 << 64, 3 * size, np.uint64)
            common = -(-percent * size // 100)
            own = int(rng.integers(0, size - common + 1))
            a, b = (np.unique(x) for x in (pool[:common + own], np.append(pool[:common], pool[size + own:2 * size - common])))
            union = len(np.union1d(a, b))
            assert 100 * len(np.intersect1d(a, b)) >= percent * union
            if not np.array_equal(a, b):
                assert np.isin(set_join.signatures(a, percent), set_join.signatures(b, percent)).any(), (len(a), len(b))


def test_classes_match_all_pairs(spark):
    rng = random.Random(7)
    line = [f"often{i}" for i in range(30)]                     # a passage that many texts share
    rows, number = [], 0
    for _ in range(60):
        words = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([4, 6, 12, 40, 200]))] + rng.choice([[], line])
        for _ in range(rng.choice([1, 2, 5])):
            rows.append((number := number + 1, " ".join(words)))
            words = changed(rng, words, rng.randint(0, max(1, len(words) // 40)))
    rows += [(900, None), (901, ""), (902, " \n"), (3, rows[9][1]), (904, rows[9][1].upper()), (905, rows[9][1]),
             (905, rows[9][1]), (None, rows[12][1]), (None, None), (906, "long " * 3000)]
    check(spark, rows)


def test_crowds_of_near_copies(spark, monkeypatch):
    """Many near copies of one text, in small blocks, and unlike texts that mostly hold one passage."""
    monkeypatch.setattr(set_join, "BLOCK", 20)
    monkeypatch.setattr(set_join, "SHINGLES_AT_ONCE", 2000)
    rng = random.Random(8)
    words = [f"w{i}" for i in range(120)]
    rows = [(i, " ".join(changed(rng, words, rng.randint(1, 5)))) for i in range(150)]
    rows += [(200 + i, " ".join(words[:60] + [f"own{i}x{j}" for j in range(25)])) for i in range(80)]
    check(spark, rows)


def test_crowds_are_ruled_out_where_they_meet(spark):
    """Sets of one group that are almost similar enough do not leave the comparison as pairs."""
    rng = np.random.default_rng(9)
    common, rows = rng.integers(0, 1 << 64, 300, np.uint64), []
    for key in range(60):
        hashes = np.append(common, rng.integers(0, 1 << 64, 65, np.uint64))
        counts = np.bincount((hashes >> np.uint64(54)).astype(np.int64), minlength=set_join.REGIONS)
        rows.append((key, key, (len(hashes), np.packbits(counts & 1).view(np.int64).tolist())))
    distinct = spark.createDataFrame(rows, "key long, first_id long, set struct<size long, odd array<long>>")
    groups = distinct.selectExpr("1L AS `group`", "key")
    parts = spark.createDataFrame([], "node long, component long")
    assert set_join._unlinked(groups, distinct, parts, 80).count() == 0
    assert set_join._unlinked(groups, distinct, parts, 60).count() == 60 * 59 // 2


def test_unlike_large_sets_are_not_compared_by_shingle(spark, monkeypatch):
    """Pairs of large sets stay candidates only if they are similar, whatever the sizes of the two."""
    monkeypatch.setattr(set_join, "PAIRS_AT_ONCE", 50)
    rng = np.random.default_rng(12)
    texts = []
    for size in (900, 1000, 2000, 2040, 5000):
        common = rng.integers(0, 1 << 64, size, np.uint64)
        texts += [np.append(common, rng.integers(0, 1 << 64, size // 9, np.uint64)) for _ in range(2)]     # at 81 %
        texts += [np.append(common[:size // 2], rng.integers(0, 1 << 64, size // 2, np.uint64)) for _ in range(3)]
    rows = [(key, (len(h),), set_join.fine_odd(h)) for key, h in enumerate(texts)]
    distinct = spark.createDataFrame(rows, "key long, set struct<size long>, fine binary")
    pairs = [(a, b) for b in range(len(texts)) for a in range(b)]
    kept = set(map(tuple, set_join._finely_plausible(spark.createDataFrame(pairs, "a long, b long"), distinct, 80).collect()))
    large = {(a, b) for a, b in pairs if min(len(texts[a]), len(texts[b])) > set_join.REGIONS}
    similar = {(a, b) for a, b in pairs if 100 * len(np.intersect1d(texts[a], texts[b])) >= 80 * len(np.union1d(texts[a], texts[b]))}
    assert len(similar & large) == 4 and kept == similar | (set(pairs) - large)


def test_shingles_travel_once(spark, monkeypatch):
    """Sets that pairs connect are compared in one place, or in few if they are too many for one."""
    distinct = spark.createDataFrame([(i, (100,)) for i in range(200)], "key long, set struct<size long>")
    pairs = spark.createDataFrame([(a, b) for a in range(100) for b in (100, 101, 102, 103)], "a long, b long")
    visits = set_join._placed(pairs, distinct).selectExpr("place", "explode(array(a, b)) AS key").distinct()
    assert visits.count() == 104
    monkeypatch.setattr(set_join, "SHINGLES_AT_ONCE", 4000)
    placed = set_join._placed(pairs, distinct)
    assert sorted(map(tuple, placed.select("a", "b").collect())) == sorted(map(tuple, pairs.collect()))
    assert placed.select("place").distinct().count() > 1


def test_empty_table(spark):
    assert set_join.similar_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0
