"""Toxicity by a support vector machine on a subsequence string kernel.

The kernel compares words by the four-letter subsequences they share within six
letters; each skipped letter weakens a match. So an insult with inserted letters still
resembles the plain one. Punctuation inside words and spaces between single letters are
skipped altogether.

Nyström landmarks span the kernel's space. The trained machine is a weighted sum of
kernels with the landmarks, and so of shared subsequences: one table of weights by
subsequence scores any word. A text is as toxic as its worst word.
"""

from __future__ import annotations

import itertools
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aircal.llm.words import SPACE, prepare_batches, sampled, text_bytes

# At most this many labelled texts of each class are learned from.
TRAINING_TEXTS = 1500
LANDMARKS = 256
PREDICTED_FROM = 0.3

_GAP_DECAY = 0.6
# Offsets of the second to fourth letter after the first.
_PATTERNS = list(itertools.combinations(range(1, 6), 3))

# Letters by their place in the alphabet, digits as one symbol; everything else is
# skipped. Of a longer UTF-8 letter the last bytes count, in Latin as its plain letter.
_SYMBOLS = np.zeros(256, np.int32)
_SYMBOLS[65:91] = _SYMBOLS[97:123] = np.arange(1, 27)
_SYMBOLS[48:58] = 31
_SYMBOLS[128:192] = 27 + np.arange(64) % 4
for _plain, _first, _last in [(1, 0, 5), (3, 7, 7), (5, 8, 11), (9, 12, 15), (14, 17, 17), (15, 18, 22), (21, 25, 28)]:
    _SYMBOLS[128 + _first : 129 + _last] = _SYMBOLS[160 + _first : 161 + _last] = _plain


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray  # by subsequence
    slope: float
    intercept: float


def letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of all words laid end to end, word starts with the total, words by text."""
    data, bounds = text_bytes(texts)
    breaks = np.cumsum(SPACE[data], dtype=np.int32)
    symbols = _SYMBOLS[data]
    kept = np.flatnonzero(symbols)
    text = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(np.searchsorted(kept, bounds)))
    word = breaks[kept] + text  # differs between any two words
    starts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]])) if len(kept) else kept
    single = np.diff(np.append(starts, len(kept))) == 1
    same_text = np.concatenate([[False], text[starts[1:]] == text[starts[:-1]]]) if len(starts) else single
    spaced = single & np.concatenate([[False], single[:-1]]) & same_text if len(starts) else single
    starts = starts[~spaced]
    return symbols[kept], np.append(starts, len(kept)), np.searchsorted(text[starts] if len(starts) else starts, np.arange(len(texts) + 1))


def subsequences(symbols: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each pattern of gaps, by the place of the first letter: whether the word is
    long enough, the subsequence's number, and the pattern's weight.
    """
    left = np.repeat(starts[1:].astype(np.int32), np.diff(starts)) - np.arange(len(symbols), dtype=np.int32)
    padded = np.concatenate([symbols, np.zeros(5, symbols.dtype)])
    shifted = [padded << np.int32(5 * k) for k in (3, 2, 1, 0)]
    n = len(symbols)
    for a, b, c in _PATTERNS:
        yield left > c, shifted[0][:n] + shifted[1][a : a + n] + shifted[2][b : b + n] + shifted[3][c : c + n], _GAP_DECAY ** (c - 3)


def norms(starts: np.ndarray) -> np.ndarray:
    """Length in the kernel's space of a word of distinct subsequences."""
    lengths = np.diff(starts)
    squares = np.zeros(len(lengths))
    for *_, c in _PATTERNS:
        squares += np.maximum(lengths - c, 0) * _GAP_DECAY ** (2 * (c - 3))
    return np.sqrt(np.maximum(squares, 1e-9))


def word_scores(weights: np.ndarray, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    found = np.zeros(len(symbols), np.float32)
    for fits, number, weight in subsequences(symbols, starts):
        found += weights.take(number) * (fits * np.float32(weight))
    total = np.concatenate([[0.0], np.cumsum(found, dtype=np.float64)])
    return (total[starts[1:]] - total[starts[:-1]]) / norms(starts)


def text_scores(weights: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Score of each text's worst word; at least 0."""
    symbols, starts, bounds = letters(texts)
    scores = np.append(word_scores(weights, symbols, starts), 0.0)
    filled = np.diff(bounds) > 0
    worst = np.zeros(len(texts))
    if filled.any():
        worst[filled] = np.maximum.reduceat(scores, bounds[:-1][filled])
    return np.maximum(worst, 0.0)


def kernel(words: list[str], landmarks: list[str]) -> np.ndarray:
    symbols, starts, _ = letters(pa.array(landmarks))
    column = np.zeros(32**4, np.int32)
    owner = np.repeat(np.arange(len(landmarks)), np.diff(starts))
    found = [(n[fits], owner[fits], w) for fits, n, w in subsequences(symbols, starts)]
    known = np.unique(np.concatenate([n for n, _, _ in found]))
    column[known] = np.arange(1, len(known) + 1)
    table = np.zeros((len(known) + 1, len(landmarks)), np.float32)
    for number, mark, weight in found:
        np.add.at(table, (column[number], mark), weight)
    table /= norms(starts)
    symbols, starts, _ = letters(pa.array(words))
    owner = np.repeat(np.arange(len(words)), np.diff(starts))
    out = np.zeros((len(words), len(landmarks)), np.float32)
    for fits, number, weight in subsequences(symbols, starts):
        shared = fits & (column[number] > 0)
        np.add.at(out, owner[shared], weight * table[column[number[shared]]])
    return out / norms(starts)[:, None]


def fit_machine(toxic: dict[str, int], clean: list[str], rounds: int = 50, penalty: float = 3e-4) -> np.ndarray:
    """Subsequence weights of a squared-hinge machine between toxic words, with their counts, and clean ones."""
    counts, toxic = np.array(list(toxic.values()), float), list(toxic)
    marks = (toxic[: LANDMARKS // 2] + clean)[:LANDMARKS]
    values, vectors = np.linalg.eigh(kernel(marks, marks).astype(float) + 1e-3 * np.eye(len(marks)))
    project = vectors / np.sqrt(np.maximum(values, 1e-3)) @ vectors.T
    points = np.hstack([kernel(toxic + clean, marks) @ project, np.ones((len(toxic) + len(clean), 1))])
    side = np.repeat([1.0, -1.0], [len(toxic), len(clean)])
    share = np.concatenate([0.5 * counts / counts.sum(), np.full(len(clean), 0.5 / len(clean))])
    machine = np.zeros(points.shape[1])
    for _ in range(rounds):  # Newton steps on the points inside the margin
        inside = points[side * (points @ machine) < 1]
        picked = side * (points @ machine) < 1
        curve = (inside * share[picked, None]).T @ inside + penalty * np.eye(len(machine))
        new = np.linalg.solve(curve, inside.T @ (share * side)[picked])
        if np.allclose(new, machine, atol=1e-6):
            break
        machine = new
    symbols, starts, _ = letters(pa.array(marks))
    owner, scale = np.repeat(np.arange(len(marks)), np.diff(starts)), project @ machine[:-1] / norms(starts)
    weights = np.zeros(32**4)
    for fits, number, weight in subsequences(symbols, starts):
        np.add.at(weights, number[fits], weight * scale[owner[fits]])
    return weights.astype(np.float32)


def sentences(text: str) -> list[list[str]]:
    """Words of each sentence that are long enough to have a subsequence."""
    return [[w for w in re.findall(r"[^\W_]{4,}", s.lower())] for s in re.split(r"[.!?\n]+", text or "")]


def train_toxicity_model(texts: list[str], toxic: list[int], toxic_share: float | None = None) -> ToxicityModel:
    """Learn from sentences that carry the labels of their texts.

    A toxic text need not be toxic in each sentence. Its telling words are those that
    recur in sentences of toxic texts and never stand in others. The machine is fitted to
    them and to clean words, then again with the clean words it had scored highest.
    ``toxic_share`` is the share of toxic texts to expect where scores become chances.
    """
    label = np.array(toxic, bool)
    seen = {True: Counter(), False: Counter()}
    for text, bad in zip(texts, label):
        seen[bool(bad)].update({w for s in sentences(text) for w in s})
    suspects = sorted((w for w, n in seen[True].items() if n >= 3 and w not in seen[False]), key=lambda w: (-seen[True][w], w))[:4000]
    clean = sorted(seen[False], key=lambda w: (-seen[False][w], w))
    if not suspects or not clean:
        return ToxicityModel(np.zeros(32**4, np.float32), 0.0, float(np.log(1e-3)))
    hard = clean[:2000]
    for _ in range(6):
        weights = fit_machine({w: seen[True][w] for w in suspects}, hard)
        symbols, starts, _ = letters(pa.array(clean))
        worst = np.argsort(-word_scores(weights, symbols, starts), kind="stable")[:1000]
        hard = list(dict.fromkeys([*(clean[i] for i in worst), *hard]))
    scores = text_scores(weights, pa.array(texts, pa.string()))
    share = label.mean() if toxic_share is None else toxic_share
    mass = np.where(label, share / max(1, label.sum()), (1 - share) / max(1, (~label).sum()))
    line = np.zeros(2)
    points = np.stack([scores, np.ones(len(scores))], axis=1)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-points @ line))
        slope = points.T @ (mass * (label - chance)) - 1e-4 * line
        line += np.linalg.solve((points * (mass * chance * (1 - chance))[:, None]).T @ points + 1e-4 * np.eye(2), slope).clip(-5, 5)
    return ToxicityModel(weights, float(line[0]), float(line[1]))


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, size: int = TRAINING_TEXTS) -> ToxicityModel:
    """Learn from the texts of at most ``size`` labelled documents of each class.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Without a label the model finds every
    text harmless.
    """
    known = labels.where("toxic is not null").select("doc_id", "toxic")
    share = known.agg(F.avg("toxic")).first()[0]
    if share is None:
        return train_toxicity_model([], [])
    picked = sampled(known.where("toxic = 1"), size).union(sampled(known.where("toxic = 0"), size)).dropDuplicates(["doc_id"])
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").limit(4 * size).toArrow().sort_by([("doc_id", "ascending")])
    return train_toxicity_model(rows["text"].to_pylist(), rows["toxic"].to_pylist(), float(share))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = PREDICTED_FROM) -> DataFrame:
    """``docs`` with ``score``, the chance from 0 to 1 that the whole text is toxic, and ``predicted``.

    Null and empty texts and texts without letters score as if their worst word were
    harmless. ``predicted`` is 1 from ``threshold`` up, else 0. Columns of these names in
    the input are replaced.
    """
    prepare_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 4 MB, whatever the corpus

    @F.arrow_udf(T.DoubleType())
    def scored(texts: pa.Array) -> pa.Array:
        m = shared.value
        return pa.array(1 / (1 + np.exp(-(m.slope * text_scores(m.weights, texts) + m.intercept))))

    return docs.withColumn("score", scored("text")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
