"""Toxic passages: maximum-scoring segments of token log-odds, judged by extreme-value statistics."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiegraph.session import staged

TRAINING_ROWS = 100_000    # labelled rows to learn from, about; more are thinned out by a hash of the text
PRIOR_SHARE = 0.1          # weight of the Dirichlet prior as a share of all counts
CERTAINTY = 10.0           # log-likelihood gain a token needs to count as toxic at all
DRIFT = 1.0                # taken off every token, so that ordinary text scores below zero
RARE = 4                   # tokens in fewer training texts than this count as unseen
FLOOR = -2.0               # score of rare and unseen tokens, and the lowest of all
SEARCH_SPACE = 0.1         # share of a text's positions that count as separate chances of a high score
# Letters are lower-cased, and every other ASCII character separates tokens.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


@dataclass(frozen=True)
class ToxicityModel:
    """Token scores, the decay of high scores in clean text, and the calibration of the evidence.

    The clean scores are the same for passages that speak against toxicity; without any, none count."""
    scores: dict[bytes, float]
    decay: float
    intercept: float
    slope: float
    clean_scores: dict[bytes, float] = field(default_factory=dict)
    clean_decay: float = 1.0
    clean_slope: float = 0.0


def tokens_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(LETTERS).split()


def best_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as (start, end, score), in text order.

    One left-to-right pass: each positive token opens a segment, which absorbs earlier ones
    as long as that raises the score. Every segment is then worth more than any part of it
    and cannot be extended with profit; segments never overlap."""
    total = np.cumsum(scores)
    # Start, end, total before, total after, and the latest earlier segment with a lower total before it.
    found: list[tuple[int, int, float, float, int]] = []
    for at in np.flatnonzero(scores > 0).tolist():
        start, before, after = at, float(total[at] - scores[at]), float(total[at])
        lower = _latest_below(found, before)
        while lower >= 0 and found[lower][3] < after:
            start, before = found[lower][0], found[lower][2]
            del found[lower:]
            lower = _latest_below(found, before)
        found.append((start, at + 1, before, after, lower))
    return [(s, e, after - before) for s, e, before, after, _ in found]


def _latest_below(found: list, before: float) -> int:
    """Index of the latest segment whose total before it is below ``before``, or -1."""
    at = len(found) - 1
    while at >= 0 and found[at][2] >= before:
        at = found[at][4]
    return at


def evidence(text: bytes | None, scores: dict[bytes, float], decay: float) -> float:
    """How far the text's segments exceed the highest score expected of clean text of its length.

    In clean text the top score of n tokens follows an extreme-value law around log(n) / decay;
    each segment above that adds its excess."""
    tokens = tokens_of(text)
    expected = np.log1p(SEARCH_SPACE * len(tokens))
    values = np.array([scores.get(t, FLOOR) for t in tokens])
    return float(sum(max(0.0, decay * s - expected) for _, _, s in best_segments(values)))


def fit_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic",
                 max_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from rows with a 0/1 label; rows with a null label are left out.

    A token counts once per text, so one text that repeats a word proves little. Uses about
    ``max_rows`` rows whatever the table's size, so the model stays small. Without
    rows of both labels every text scores the share of toxic rows (0 without any rows)."""
    rows = labelled.where(F.col(label_col).isNotNull()).select(
        F.col(text_col).cast("binary").alias("text"), F.col(label_col).cast("int").alias("toxic"))
    rows = thin_out(rows, "text", max_rows)
    counts = staged(rows.mapInPandas(_count_tokens, "token binary, toxic int, n long").groupBy("token").agg(
        F.sum(F.col("n") * F.col("toxic")).alias("bad"), F.sum(F.col("n") * (1 - F.col("toxic"))).alias("good")),
        "token_counts")
    bad_total, good_total = (int(x or 0) for x in counts.agg(F.sum("bad"), F.sum("good")).first())
    scores, decay = _token_scores(counts, "bad", "good", bad_total, good_total)
    clean_scores, clean_decay = _token_scores(counts, "good", "bad", good_total, bad_total)
    seen = rows.select("toxic", _evidence_udf(scores, decay)("text").alias("evidence"),
                       _evidence_udf(clean_scores, clean_decay)("text").alias("clean")).toPandas()
    intercept, slope, clean_slope = _calibrated(seen["evidence"].to_numpy(), seen["clean"].to_numpy(), seen["toxic"].to_numpy())
    return ToxicityModel(scores, decay, intercept, slope, clean_scores if clean_slope else {}, clean_decay, clean_slope)


def _token_scores(counts: DataFrame, own: str, other: str, own_total: int, other_total: int) -> tuple[dict[bytes, float], float]:
    """Scores of the tokens that speak for the texts counted in ``own``, and their decay in the others."""
    if not (own_total and other_total):
        return {}, 1.0
    prior_total = PRIOR_SHARE * (own_total + other_total)
    prior = PRIOR_SHARE * (F.col(own) + F.col(other))
    mine, theirs = F.col(own) + prior, F.col(other) + prior
    odds = F.log(mine / (own_total + prior_total - mine)) - F.log(theirs / (other_total + prior_total - theirs))
    # How much better two separate rates explain a token's counts than one shared rate.
    seen, usual = F.col(own) + F.col(other), own_total / (own_total + other_total)
    gain = sum(F.when(F.col(c) > 0, F.col(c) * F.log(F.col(c) / (seen * rate))).otherwise(0)
               for c, rate in ((own, usual), (other, 1 - usual)))
    score = F.when((odds < 0) | (gain > CERTAINTY), odds).otherwise(0) - DRIFT
    found = counts.select("token", other, score.alias("score")).where((seen >= RARE) & (F.col("score") > FLOOR))
    if found.where("score > 0").isEmpty():      # no passage can tell anything
        return {}, 1.0
    table = found.toPandas()
    return dict(zip(map(bytes, table["token"]), table["score"])), _decay(
        table["score"].to_numpy(), table[other].to_numpy(), other_total)


def thin_out(rows: DataFrame, key: str, max_rows: int) -> DataFrame:
    """About ``max_rows`` of the rows, chosen by a hash of ``key``; all of them if there are fewer."""
    share = max_rows / max(rows.count(), 1)
    return rows if share >= 1 else rows.where(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)


def _count_tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for label, texts in batch.groupby("toxic")["text"]:
            counted = Counter()
            for text in texts:
                counted.update(set(tokens_of(text)))
            yield pd.DataFrame({"token": list(counted), "toxic": label, "n": list(counted.values())})


def _decay(scores: np.ndarray, counts: np.ndarray, total: int) -> float:
    """The rate at which high segment scores thin out in clean text: the positive root x of
    sum(p * exp(x * score)) = 1. A token never seen there counts as half an occurrence."""
    shares = np.maximum(counts, 0.5) / total
    rest = max(0.0, 1 - shares.sum())
    low, high = 0.0, 20.0
    for _ in range(60):
        middle = (low + high) / 2
        if (shares * np.exp(middle * scores)).sum() + rest * np.exp(middle * FLOOR) > 1:
            high = middle
        else:
            low = middle
    return max(low, 0.1)


def _calibrated(evidence: np.ndarray, clean: np.ndarray, label: np.ndarray) -> tuple[float, float, float]:
    """Intercept and slopes of a lightly regularised logistic fit: evidence never lowers the
    probability, clean evidence never raises it, and one that would is left out."""
    share = (label.sum() + 0.5) / (len(label) + 1) if len(label) else 0.0
    if len(set(label.tolist())) < 2:
        return (float(np.log(share / (1 - share))) if share else -np.inf), 0.0, 0.0
    used = np.array([1.0, 1.0, 1.0])
    while True:
        design = np.column_stack([np.ones(len(label)), np.log1p(evidence), np.log1p(clean)]) * used
        weights = np.array([np.log(share / (1 - share)), 0.0, 0.0])
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
            curve = design.T @ (design * (p * (1 - p))[:, None]) + 0.5 * np.eye(3)
            weights = weights + np.linalg.solve(curve, design.T @ (label - p) - 0.5 * weights)
        wrong = weights * [0, 1, -1] < 0
        if not wrong.any():
            return float(weights[0]), float(weights[1]), float(weights[2])
        used[wrong] = 0.0


def _evidence_udf(scores: dict[bytes, float], decay: float):
    @F.pandas_udf("double")
    def of_batch(texts: pd.Series) -> pd.Series:
        return pd.Series([evidence(t, scores, decay) if scores else 0.0 for t in texts], dtype="float64")
    return of_batch


def with_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", out: str = "toxicity") -> DataFrame:
    """``docs`` with each whole text's probability of being toxic, from 0 to 1.

    Only the text counts. Null and empty texts score like texts without any telling passage;
    repeated rows score alike. An existing column named ``out`` is replaced."""
    text = F.col(text_col).cast("binary")
    weight = F.lit(model.intercept) + model.slope * F.log1p(_evidence_udf(model.scores, model.decay)(text))
    if model.clean_scores:
        weight += model.clean_slope * F.log1p(_evidence_udf(model.clean_scores, model.clean_decay)(text))
    return docs.withColumn(out, 1 / (1 + F.exp(-weight)))


def toxic_passages(text: str, model: ToxicityModel) -> list[tuple[int, int, float]]:
    """The significant passages of one text: first token, end token and expected number of
    clean passages as high (below 1)."""
    tokens = tokens_of(text.encode())
    values = np.array([model.scores.get(t, FLOOR) for t in tokens])
    space = 1 + SEARCH_SPACE * len(tokens)
    found = [(s, e, float(space * np.exp(-model.decay * score))) for s, e, score in best_segments(values)]
    return [f for f in found if f[2] < 1]
