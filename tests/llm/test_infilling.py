"""Infilling examples against plain string slicing, and the exact way back. All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re

from tiegraph.llm import infilling


def plain_example(doc_id, text):
    """The same example by Python's own string slices."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    n = len(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_and_their_texts(spark):
    rng = random.Random(3)
    letters = "ab <é–\U0001F600\n>PSM"
    texts = ["".join(rng.choices(letters, k=rng.choice([1, 2, 30, 5000]))) for _ in range(150)]
    texts += [None, "", "has <M> inside", "<", "x" * 200_000, "é" * 4096, texts[0], texts[0]]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(None, "no id", "x", 1), (0, texts[0], "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string, id int")
    made = infilling.infilling_examples(docs)
    got = made.withColumn("back", infilling.restore_text(made["output"], made["form"])).collect()
    assert sorted(map(repr, ((r.doc_id, *r[1:6]) for r in got))) == sorted(
        repr((i, *plain_example(i, t))) for i, t, *_ in rows)
    assert sorted(map(repr, ((r.doc_id, r.back) for r in got))) == sorted(repr((i, t or "")) for i, t, *_ in rows)
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert infilling.infilling_examples(docs).count() == 0


def test_cuts_between_words():
    rng = random.Random(5)
    for size in (0, 1, 7, 6000):
        text = "".join(rng.choice(["é", "b", " ", "  "]) for _ in range(size))
        counts = infilling.BlockCounts(text.encode(), re.compile(rb"[^ ]+"))
        starts = [m.start() for m in re.finditer("[^ ]+", text)]
        assert counts.n_units == len(starts)
        for units in {0, 1, len(starts) // 2, len(starts), len(starts) + 3}:
            at = 0 if units == 0 else starts[units] if units < len(starts) else len(text)
            assert counts.cut(units) == (len(text[:at].encode()), at)
