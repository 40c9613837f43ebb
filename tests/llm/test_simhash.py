"""SimHash classes against brute-force comparison of all pairs. All texts are made up."""

from __future__ import annotations

import random

import xxhash
from pyspark.sql import functions as F

from tests.test_components import plain_components
from tiegraph.llm import simhash


def plain_fingerprint(text, words=3):
    tokens = [t for t in "".join(c.lower() if "A" <= c <= "Z" else c if c not in "\t\n\x0b\x0c\r" else " "
                                 for c in text or "").split(" ") if t]
    grams = [" ".join(tokens[i:i + words]) for i in range(max(len(tokens) - words + 1, 1))] if tokens else []
    hashes = [xxhash.xxh64(g.encode(), seed=42).intdigest() for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_links(prints, max_bits=3):
    prints = sorted(set(prints))
    return [(a, b) for i, a in enumerate(prints) for b in prints[i + 1:] if (a ^ b).bit_count() <= max_bits]


def unsigned(x):
    return x & (1 << 64) - 1


def test_fingerprint_follows_its_definition():
    texts = ["", None, "one", "One two", "a b\tc\nd A B C", "É ÉA x y z\x1c q", "w " * 500]
    for text in texts:
        got = simhash.fingerprint(text.encode() if text is not None else None, 3)
        assert unsigned(got) == plain_fingerprint(text)


def test_links_connect_what_all_close_pairs_connect(spark, monkeypatch):
    rng = random.Random(1)
    centre = rng.getrandbits(64)
    prints = {rng.getrandbits(64) for _ in range(200)}
    for _ in range(300):                                     # random walks, three bits a step
        p = rng.choice(sorted(prints))
        for b in rng.sample(range(64), rng.randint(1, 4)):
            p ^= 1 << b
        prints.add(p)
    for _ in range(300):                                     # a crowd around one fingerprint
        prints.add(centre ^ sum({1 << rng.randrange(64) for _ in range(3)}))
    monkeypatch.setattr(simhash, "BLOCK", 50)
    rows = spark.createDataFrame([(p - (p >> 63 << 64),) for p in prints], "fingerprint long")
    for max_bits in (3, 1):
        got = [(unsigned(r.a), unsigned(r.b)) for r in simhash.link_fingerprints(rows, max_bits).collect()]
        assert all(0 < (a ^ b).bit_count() <= max_bits for a, b in got)
        assert plain_components(got) == plain_components(plain_links(prints, max_bits))


def test_exploded_fingerprints_are_never_broadcast(spark):
    prints = spark.range(1000).select(F.xxhash64("id").alias("fingerprint"))
    plan = simhash.link_fingerprints(prints, 3)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


def test_classes_of_texts(spark):
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = []
    for i in range(60):
        words = rng.choices(vocabulary, k=rng.choice([3, 40, 300]))
        rows.append((3 * i + 1, " ".join(words)))
        changed = list(words)
        changed[rng.randrange(len(words))] = "changed"
        rows.append((3 * i, " ".join(changed)))
    rows += [(900, None), (901, ""), (902, " \n"), (903, rows[0][1]), (903, rows[0][1]), (None, rows[2][1])]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows],
                                 "doc_id long, text string, fingerprint string, component_id int")
    got = simhash.near_duplicates(docs).collect()
    assert sorted((r.doc_id is None, r.doc_id) for r in got if r.doc_id) == sorted(
        (False, i) for i, _ in rows if i)
    prints = {(i, t): plain_fingerprint(t) for i, t in rows}
    parts = plain_components(plain_links(prints.values()))
    smallest = {}
    for (i, _), p in prints.items():
        if i is not None:
            smallest[parts.get(p, p)] = min(i, smallest.get(parts.get(p, p), i))
    want = sorted((i or -1, prints[i, t], smallest[parts.get(prints[i, t], prints[i, t])]) for i, t in rows)
    assert sorted((r.doc_id or -1, unsigned(r.fingerprint), r.component_id) for r in got) == want


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
