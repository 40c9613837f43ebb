"""Benchmark passages against a full edit-distance table. All texts are made up."""

from __future__ import annotations

import random

from tiegraph.llm import decontamination


def plain_best(item, text):
    """Fewest edits between ``item`` and any stretch of ``text``."""
    costs = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(costs[j - 1] + (a != b), costs[j] + 1, new[-1] + 1))
        costs = new
    return min(costs)


def edited(rng, text, edits):
    chars = list(text)
    for _ in range(edits):
        at = rng.randrange(len(chars))
        chars[at:at + 1] = rng.choice([[], ["#"], [chars[at], "#"]])
    return "".join(chars)


def test_passages_match_the_full_table(monkeypatch):
    rng = random.Random(8)
    syllables = ["tha", "ing", "er", "on", "re", " ", "st", " a", "é", "日本"]
    made = lambda n: " ".join("".join(rng.choices(syllables, k=n)).split())
    items = [made(n) for n in (20, 30, 60, 90, 90)] + ["abcdefgh", "short", "", None]
    texts = [None, "", "x", *items[:6]]
    for _ in range(60):
        item = rng.choice(items[:5])
        texts.append(f"{made(rng.randrange(60))} {edited(rng, item, rng.randrange(len(item) // 7 + 2))} {made(rng.randrange(60))}")
    index = decontamination.index_items(items, 0.1)
    norm = lambda t: " ".join((t or "").lower().split())
    want = {}
    for t, text in enumerate(texts):
        for i, item in enumerate(items):
            if len(norm(item)) >= 8 and (cost := plain_best(norm(item), norm(text))) <= index.budgets[i]:
                want[t, i] = cost
    assert len(want) > 30
    for size in (40, 700, 1 << 20):
        monkeypatch.setattr(decontamination, "TEXT_CHARS", size)
        got = {(t, i): cost for t, i, cost, _ in decontamination.find_items(texts, index)}
        assert got == want


def test_documents(spark, monkeypatch):
    item = "What is the tallest tower that the made-up town of Orrin has built since 1900?"
    bench = spark.createDataFrame([(7, item, 0), (8, item, 0), (9, None, 0), (None, "unrelated question text", 0)],
                                  "item_id long, text string, edits int")
    docs = spark.createDataFrame([(1, "Quiz: " + item.upper().replace(" ", "\n ")), (2, None), (3, "clean"), (3, item[2:])],
                                 "doc_id long, text string")
    for chars in (1 << 24, 40):
        monkeypatch.setattr(decontamination, "ITEM_CHARS", chars)
        rows = decontamination.with_benchmark_passages(docs, bench).collect()
        got = sorted((r.doc_id, *p) for r in rows for p in r.passages)
        end = len(item)
        assert got == [(1, 7, 0, end + 6), (1, 8, 0, end + 6), (3, 7, 2, end - 2), (3, 8, 2, end - 2)]
    assert decontamination.with_benchmark_passages(docs.limit(0), bench).count() == 0
    nothing = decontamination.with_benchmark_passages(docs, bench.limit(0)).collect()
    assert [r.passages for r in nothing] == [[]] * 4
