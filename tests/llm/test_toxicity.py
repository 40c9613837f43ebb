"""Segment search against brute force, and held-out accuracy on texts made up here."""

from __future__ import annotations

import random

import numpy as np

from tiegraph.llm import toxicity


def plain_segments(scores):
    """Repeatedly take the best segment, then look to its left and right."""
    def split(lo, hi):
        best = max(((sum(scores[i:j]), -(j - i), -i) for i in range(lo, hi) for j in range(i + 1, hi + 1)),
                   default=(0, 0, 0))
        if best[0] <= 0:
            return []
        i, j = -best[2], -best[2] - best[1]
        return split(lo, i) + [(i, j, best[0])] + split(j, hi)
    return split(0, len(scores))


def test_segments_match_brute_force():
    rng = random.Random(5)
    for _ in range(300):
        scores = [rng.choice([-7, -3.125, -1.0625, -0.5, 1.25, 2.03125, 4.015625]) + rng.randrange(64) / 4096
                  for _ in range(rng.randrange(14))]
        assert toxicity.best_segments(np.array(scores)) == plain_segments(scores)


def sample(rng, label):
    words = rng.choices([f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)], k=rng.choice([5, 40, 900]))
    if label:
        for _ in range(rng.randint(2, 4)):
            words.insert(rng.randrange(len(words)), rng.choice(["Badone.", "badtwo", "BADTHREE!"]))
    return " ".join(words)


def test_held_out_texts(spark):
    rng = random.Random(6)
    rows = [(i, sample(rng, i % 5 == 0), int(i % 5 == 0), 0.5) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, evidence double").repartition(4)
    model = toxicity.fit_toxicity(docs.where("doc_id < 600"))
    scored = toxicity.with_toxicity(docs.where("doc_id >= 600"), model).collect()
    assert all((r.toxicity >= 0.7) == bool(r.toxic) for r in scored)
    passages = toxicity.toxic_passages("worda " * 50 + "badone badtwo " + "wordb " * 50, model)
    assert [(s, e) for s, e, _ in passages] == [(50, 52)]


def test_texts_known_by_what_they_lack(spark):
    rng = random.Random(7)
    rows = [(i, sample(rng, i % 5 == 0), int(i % 5 != 0)) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int").repartition(4)
    scored = toxicity.with_toxicity(docs.where("doc_id >= 600"), toxicity.fit_toxicity(docs.where("doc_id < 600"))).collect()
    assert min(r.toxicity for r in scored if r.toxic) > max(r.toxicity for r in scored if not r.toxic)


def test_odd_texts_and_labels(spark):
    model = toxicity.ToxicityModel({b"bad": 3.0}, 2.0, -2.0, 1.5)
    docs = spark.createDataFrame([(None,), ("",), ("bad",), ("bad " * 50000,), ("ok",), ("ok",)], "text string")
    scores = [r.toxicity for r in toxicity.with_toxicity(docs, model).collect()]
    assert scores[0] == scores[1] == scores[4] == scores[5] < scores[2] < scores[3] <= 1
    for labels in ([], [(None, None)], [("a", 0), (None, 0)], [("a", 1)]):
        fitted = toxicity.fit_toxicity(spark.createDataFrame(labels, "text string, toxic int"))
        got = {r.toxicity for r in toxicity.with_toxicity(docs, fitted).collect()}
        assert len(got) == 1 and 0 <= got.pop() <= 1
    assert toxicity.with_toxicity(docs.limit(0), model).count() == 0
