"""Language identification by averaged subword embeddings and a linear softmax.

A text is the mean of the embeddings of its hashed byte n-grams. Embeddings and
softmax are trained together by stochastic gradient descent. Both are linear, so a
trained model scores with one row of class scores for each hashed n-gram.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aircal.llm.words import LOWER, prepare_batches, sampled, text_bytes

# At most this many labelled texts are learned from.
TRAINING_TEXTS = 2000
NGRAMS = (2, 3, 4)
BUCKETS = 1 << 16
UNDETERMINED = "und"

_LETTERS = np.where(np.isin(np.arange(256), [*range(97, 123), *range(128, 256)]), np.arange(256), 32).astype(np.uint32)

IDENTIFIED = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("accepted", T.BooleanType())])


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # [bucket, language]
    bias: np.ndarray
    sharpness: float  # fitted so that a score is the share of right answers
    least: float  # predictions that score lower aren't accepted


def subwords(texts: pa.Array):
    """For each n-gram length: the hashed n-grams, and where each text's start and end."""
    data, bounds = text_bytes(texts)
    symbols = _LETTERS[LOWER[data]]
    for n in NGRAMS:
        if len(symbols) < n:
            continue
        gram = np.full(len(symbols) - n + 1, n, np.uint32)
        for k in range(n):
            gram = gram * np.uint32(0x01000193) ^ symbols[k : len(symbols) - n + 1 + k]
        gram = (gram ^ gram >> np.uint32(15)) * np.uint32(0x2C1B3C6D)
        # An n-gram that reaches into the next text belongs to neither.
        yield gram >> np.uint32(16), np.minimum(bounds[:-1], len(gram)), np.maximum(np.minimum(bounds[1:] - n + 1, len(gram)), np.minimum(bounds[:-1], len(gram)))


def text_scores(table: np.ndarray, bias: np.ndarray, texts: pa.Array) -> np.ndarray:
    total, count = np.zeros((len(texts), table.shape[1])), np.zeros(len(texts))
    for grams, starts, ends in subwords(texts):
        for k in range(table.shape[1]):
            sums = np.concatenate([[0.0], np.cumsum(table[:, k][grams], dtype=np.float64)])
            total[:, k] += sums[ends] - sums[starts]
        count += ends - starts
    return total / np.maximum(count, 1)[:, None] + bias


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def train_language_model(texts: list[str], languages: list[str], width: int = 16, epochs: int = 5, rate: float = 20.0) -> LanguageModel:
    """Learn from four of five texts; calibrate on the fifth.

    Calibration picks the sharpness of the softmax with the best likelihood, one answer
    in a hundred taken as wrong, and the least score from 0.5 up above which at most one
    in a hundred predictions is wrong.
    """
    rng = np.random.default_rng(0)
    names, label = np.unique(np.array(languages), return_inverse=True)
    held = np.arange(len(texts)) % 5 == 4 if len(texts) >= 50 else np.zeros(len(texts), bool)
    bags = []
    for text in texts:
        found = np.concatenate([g[a[0] : b[0]] for g, a, b in subwords(pa.array([text]))] or [np.zeros(0, np.uint32)])
        bucket, count = np.unique(found, return_counts=True)
        bags.append((bucket.astype(np.int64), (count / max(1, len(found))).astype(np.float32)))
    embedding = rng.normal(0, 0.1, (BUCKETS, width)).astype(np.float32)
    weights, bias = rng.normal(0, 0.1, (width, len(names))).astype(np.float32), np.zeros(len(names), np.float32)
    learned = np.flatnonzero(~held)
    for epoch in range(epochs):
        speed = rate * (1 - epoch / epochs)
        for part in np.array_split(rng.permutation(learned), max(1, len(learned) // 16)):
            if not len(part):
                continue
            sizes = [len(bags[i][0]) for i in part]
            bucket = np.concatenate([bags[i][0] for i in part])
            share = np.concatenate([bags[i][1] for i in part])
            row = np.repeat(np.arange(len(part)), sizes)
            mean = np.stack([bags[i][1] @ embedding[bags[i][0]] for i in part])
            error = softmax(mean @ weights + bias)
            error[np.arange(len(part)), label[part]] -= 1
            error /= len(part)
            back = error @ weights.T
            np.add.at(embedding, bucket, -speed * share[:, None] * back[row])
            weights -= 0.05 * speed * mean.T @ error
            bias -= 0.01 * speed * error.sum(axis=0)
    table = embedding @ weights
    sharpness, least = 1.0, 0.5
    if held.any():
        raw, right = text_scores(table, bias, pa.array([t for t, h in zip(texts, held) if h])), label[held]
        truth = np.where(np.arange(len(names)) == right[:, None], 0.99, 0.01 / max(1, len(names) - 1))
        loss = {s: -(truth * np.log(softmax(raw * s) + 1e-12)).sum(axis=1).mean() for s in 2.0 ** np.arange(-6, 5, 0.5)}
        sharpness = min(loss, key=loss.get)
        chance = softmax(raw * sharpness)
        ranked = np.argsort(-chance.max(axis=1))
        wrong = np.cumsum(chance.argmax(axis=1)[ranked] != right[ranked]) / np.arange(1, len(ranked) + 1)
        if wrong[-1] > 0.01:
            fine = np.flatnonzero(wrong <= 0.01)
            least = max(least, float(chance[ranked[fine[-1]]].max())) if len(fine) else 1.0
    return LanguageModel([str(x) for x in names], table, bias, float(sharpness), least)


def fit_language_model(docs: DataFrame, size: int = TRAINING_TEXTS) -> LanguageModel:
    """Learn from at most ``size`` of the rows of ``docs`` that have text and ``lang``.

    Without such a row the model knows no language and finds every text undetermined.
    """
    labelled = docs.where("text is not null and lang is not null")
    picked = F.broadcast(sampled(labelled.select("doc_id"), size).distinct())
    rows = labelled.join(picked, "doc_id").select("doc_id", "text", "lang").limit(2 * size).toArrow().sort_by([("doc_id", "ascending")])
    if not rows.num_rows:
        return LanguageModel([UNDETERMINED], np.zeros((BUCKETS, 1), np.float32), np.zeros(1, np.float32), 1.0, 1.0)
    return train_language_model(rows["text"].to_pylist(), rows["lang"].to_pylist())


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, its ``score`` from 0 to 1 and ``accepted``.

    The whole text counts. A text that is null or has no letters is ``und`` with score 0.
    ``accepted`` is false where the score is below the calibrated least one. Columns of
    these names in the input are replaced.
    """
    prepare_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # one row per hashed n-gram, whatever the corpus

    @F.arrow_udf(IDENTIFIED)
    def identified(texts: pa.Array) -> pa.Array:
        m = shared.value
        chance = softmax(text_scores(m.scores, m.bias, texts) * m.sharpness)
        best = chance.argmax(axis=1)
        data, bounds = text_bytes(texts)
        ascii_letters = np.concatenate([[0], np.cumsum((LOWER[data] >= 97) & (LOWER[data] <= 122))])
        letters = ascii_letters[bounds[1:]] > ascii_letters[bounds[:-1]]
        for i in np.flatnonzero(~letters):
            letters[i] = any(map(str.isalpha, texts[int(i)].as_py() or ""))
        letters &= m.languages != [UNDETERMINED]
        score = np.where(letters, chance[np.arange(len(best)), best], 0.0)
        names = [m.languages[k] if known else UNDETERMINED for k, known in zip(best, letters)]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(score), pa.array(letters & (score >= m.least))], IDENTIFIED.names)

    return docs.withColumn("identified", identified("text")).withColumns({n: F.col(f"identified.{n}") for n in IDENTIFIED.names}).drop("identified")
