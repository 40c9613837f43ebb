"""Log probabilities of texts under a self-attention model, beside a word-frequency baseline."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiegraph.llm import attention
from tiegraph.llm.vocabulary import load_vocabulary
from tiegraph.session import staged

COMMON = 1e-6              # words with at least this share of all tokens, a million at most, are held by tasks
LESSON_TEXTS = 1_500       # texts for each task that trains
RATES = (0.02, 0.01, 0.005)
SLICE = 1 << 20            # characters scored at once


@dataclass(frozen=True)
class LanguageModel:
    """The attention model with its subwords, and the size of the training corpus."""
    parameters: attention.Parameters
    subwords: attention.Subwords
    vocabulary: str
    tokens: int             # words and text ends
    distinct: int
    texts: int
    learned: int            # subwords and text ends that the attention model was trained to predict


def words_of(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case."""
    return (text or b"").lower().split()


def subwords_of(words: list[bytes], encoder, end_id: int) -> np.ndarray:
    return np.append(encoder.encode_to_numpy(b" ".join([b"", *words]).decode(), disallowed_special=()), end_id)


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` and its number of occurrences ``n`` over the whole column ``text``."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counted = Counter()
            for text in batch["text"]:
                counted.update(words_of(text))
            yield pd.DataFrame({"word": list(counted), "n": list(counted.values())})

    return texts.mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def fit_language_model(texts: DataFrame, counts: DataFrame, vocabulary: str, end_token: str) -> LanguageModel:
    """Learn from the column ``text``, whose word counts are ``counts``.

    Word and subword frequencies come from all texts, and the attention model is trained once on
    every text. Its training is shared evenly among tasks, whose number grows with the corpus;
    after each of three rounds, with a third of the texts each, their parameters are averaged."""
    encoder = load_vocabulary(vocabulary)
    end_id = encoder.encode_single_token(end_token)
    total, distinct = counts.agg(F.sum("n"), F.count("*")).first()
    number = texts.count()

    def count_subwords(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = load_vocabulary(vocabulary).encode_ordinary
        found = np.zeros(encoder_size, np.int64)
        for batch in batches:
            for word, n in zip(batch["word"], batch["n"]):
                np.add.at(found, encode(" " + word.decode()), n)
        used = np.flatnonzero(found)
        yield pd.DataFrame({"id": used, "n": found[used]})

    encoder_size = encoder.n_vocab
    seen = counts.mapInPandas(count_subwords, "id int, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    frequency = np.zeros(encoder_size, np.int64)
    frequency[seen["id"]] = seen["n"]
    subwords = attention.Subwords.from_counts(frequency, end_id)

    # Rounds take rows by their place, so that copies of a text are spread over all of them. Places
    # are written down, as rows may come in another order when they are read again.
    place = F.pmod(F.monotonically_increasing_id(), F.lit(len(RATES)))
    placed = staged(texts.select("text", place.cast("int").alias("turn")), "lessons")
    learners, learned_from = number // LESSON_TEXTS + 1, 0
    parameters = attention.new_parameters(subwords.share)
    for turn, rate in enumerate(RATES):
        lessons = placed.where(F.col("turn") == turn).select("text").repartition(learners)
        learned = lessons.mapInPandas(_learn(parameters, subwords, vocabulary, end_id, rate), "packed binary, weight double")
        # Sums of about the square root of all results reach the driver.
        merged = _average(learned.repartition(isqrt(learners)).mapInPandas(_merge, "packed binary, weight double").toPandas())
        if merged is not None:
            parameters = _unpack(merged[0], parameters)
            learned_from += int(merged[1])
    return LanguageModel(parameters, subwords, vocabulary, int(total or 0) + number, distinct + (number > 0), number,
                         learned_from)


def _learn(parameters, subwords, vocabulary, end_id, rate):
    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, now, weight = load_vocabulary(vocabulary), parameters, 0
        for batch in batches:
            for texts in _slices(batch["text"]):
                numbered = [subwords.number[subwords_of(words_of(t), encoder, end_id)] for t in texts]
                given, wanted, _ = attention.windows(numbered, subwords.end)
                now = attention.train(now, given, wanted, rate)
                weight += int((wanted >= 0).sum())
        if weight:
            yield pd.DataFrame({"packed": [_pack(now)], "weight": [float(weight)]})
    return learn


def _pack(parameters: attention.Parameters) -> bytes:
    return np.concatenate([parameters[name].ravel() for name in sorted(parameters)]).astype("<f4").tobytes()


def _unpack(packed: np.ndarray, like: attention.Parameters) -> attention.Parameters:
    names = sorted(like)
    pieces = np.split(packed.astype(np.float32), np.cumsum([like[name].size for name in names])[:-1])
    return {name: piece.reshape(like[name].shape) for name, piece in zip(names, pieces)}


def _average(learned: pd.DataFrame) -> tuple[np.ndarray, float] | None:
    """The weighted mean of packed parameters and their total weight."""
    weight = float(learned["weight"].sum())
    if not weight:
        return None
    return sum(np.frombuffer(p, "<f4") * (w / weight) for p, w in zip(learned["packed"], learned["weight"])), weight


def _merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    so_far = None
    for batch in batches:
        new = _average(batch)
        if new and so_far:
            total = so_far[1] + new[1]
            new = so_far[0] * (so_far[1] / total) + new[0] * (new[1] / total), total
        so_far = new or so_far
    if so_far:
        yield pd.DataFrame({"packed": [so_far[0].astype("<f4").tobytes()], "weight": [so_far[1]]})


def _slices(texts: pd.Series) -> Iterator[list]:
    """Runs of whole texts of about SLICE characters."""
    run, size = [], 0
    for text in texts:
        run.append(text)
        size += len(text or b"")
        if size >= SLICE:
            yield run
            run, size = [], 0
    if run:
        yield run


def score_texts(docs: DataFrame, training: DataFrame, vocabulary: str, end_token: str = "<|endoftext|>",
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probabilities of whole texts, learned from ``training``, a table with the same text column.

    Returns, for every row of ``docs``, the id, ``n_tokens`` (words and the end of the text),
    ``n_known`` (those seen in training), ``train_tokens``, ``base_score`` (word frequencies,
    one added to each count) and ``score`` (the attention model). The model reads subwords of
    the lower-case words; every subword is predicted once, from the 16 to 31 before it. A null
    text is empty: only its end is scored. Repeated rows and null ids are kept, further columns
    ignored. Without training texts the model is untrained and every score is still finite.

    Frequent words, whose number is bounded by their share, are looked up where the texts are.
    Only the others are joined to the counts, and none of them can be a hot key.
    """
    lessons = training.select(F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    counts = staged(count_words(lessons), "word_counts")
    model = fit_language_model(lessons, counts, vocabulary, end_token)
    size = model.tokens + model.distinct + 1
    frequent = counts.where(F.col("n") >= max(1.0, COMMON * model.tokens)).toPandas()
    common = dict(zip(map(bytes, frequent["word"]), np.log10((frequent["n"] + 1) / size)))
    end_score = float(np.log10((model.texts + 1) / size))

    id_type = docs.schema[id_col].dataType.simpleString()
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    scored = staged(source.mapInPandas(
        _score(model, common, end_token),
        f"id {id_type}, words long, common long, base double, score double, rare array<binary>")
        .withColumn("row", F.monotonically_increasing_id()), "scored_texts")
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("row").agg(
        F.sum(F.log10((F.coalesce("n", F.lit(0)) + 1) / F.lit(float(size)))).alias("rare_base"),
        F.count("n").alias("rare_known"))
    return scored.drop("rare").join(rare, "row", "left").select(
        F.col("id").alias(id_col), (F.col("words") + 1).alias("n_tokens"),
        (F.col("common") + F.coalesce("rare_known", F.lit(0)) + int(model.texts > 0)).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", F.lit(0.0)) + end_score).alias("base_score"), "score")


def _score(model: LanguageModel, common: dict[bytes, float], end_token: str):
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = load_vocabulary(model.vocabulary)
        end_id = encoder.encode_single_token(end_token)
        for batch in batches:
            at = 0
            for texts in _slices(batch["text"]):
                words = [words_of(t) for t in texts]
                rare = [[w for w in text if w not in common] for text in words]
                ids = [subwords_of(text, encoder, end_id) for text in words]
                given, wanted, owner = attention.windows([model.subwords.number[i] for i in ids], model.subwords.end)
                logs = attention.log_probabilities(model.parameters, given, wanted).sum(axis=1, dtype=np.float64)
                yield pd.DataFrame({
                    "id": batch["id"].iloc[at:at + len(texts)].to_numpy(), "words": [len(text) for text in words],
                    "common": [len(text) - len(r) for text, r in zip(words, rare)],
                    "base": [sum(common.get(w, 0.0) for w in text) for text in words],
                    "score": np.bincount(owner, logs, len(texts)) / np.log(10) + [
                        float(model.subwords.other[i].sum(dtype=np.float64)) for i in ids],
                    "rare": rare})
                at += len(texts)
    return score
