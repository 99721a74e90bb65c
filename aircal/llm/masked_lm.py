"""Masked pseudo-likelihood of documents under a bidirectional window network.

Every token is predicted from both sides. Half of its probability comes from a network
that predicts the token's class from the classes of both neighbours, times the token's
share of its class. Frequent words are classes of their own, the others fall into classes
by their endings. The other half comes from how often the token follows its left and
precedes its right neighbour in the corpus.

Windows of classes are few, so the network is trained on their exact counts over the whole
corpus. Words and pairs of words are as many as the corpus has. They stay in Spark, which
hands every block of texts the counts of just the words and pairs that the block holds.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aircal.config import output_path
from aircal.llm.words import BATCH_BYTES, hash_spans, mix, prepare_batches, text_bytes, unused_name, word_spans

CLASSES = 128
ENDINGS = 32
# Texts of this many bytes ask for the counts of their words together.
BLOCK_BYTES = 8 << 20
# Keys of about this many bytes of text are summed up together.
SHARD_BYTES = 8 << 20
MOST_BUCKETS = 100_000  # Spark's own limit
NETWORK_WEIGHT = 0.5
_EDGE = 0  # the class beyond either end of a text
_FREQUENT = CLASSES - ENDINGS - 1

SCORES = {"n_tokens": T.LongType(), "log_likelihood": T.DoubleType(), "mean_log_likelihood": T.DoubleType()}


@dataclass(frozen=True)
class WindowModel:
    frequent: np.ndarray  # hashes of the words with a class of their own, ascending
    class_size: np.ndarray  # tokens of each class in the corpus
    log_class: np.ndarray  # [left, right, token]


def hashed_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each word, hash of its last two bytes, and the bounds of the texts."""
    data, bounds = text_bytes(texts)
    starts, ends = word_spans(data, bounds)
    word, ending = hash_spans(data, (starts, ends), (np.maximum(starts, ends - 2), ends))
    return word, ending, np.searchsorted(starts, bounds)


def classes_of(frequent: np.ndarray, word: np.ndarray, ending: np.ndarray) -> np.ndarray:
    by_ending = CLASSES - ENDINGS + (ending % np.uint64(ENDINGS)).astype(np.int64)
    if not len(frequent):
        return by_ending
    place = np.searchsorted(frequent, word).clip(max=len(frequent) - 1)
    return np.where(frequent[place] == word, place + 1, by_ending)


def pair_keys(word: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Key of each word with the one before it, and whether both stand in one text."""
    inside = np.ones(len(word), bool)
    inside[bounds[:-1][np.diff(bounds) > 0]] = False
    before = np.concatenate([word[:1], word[:-1]])
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + word), inside


def windows(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Number of the window (left, right, token) around each token."""
    left = np.concatenate([[_EDGE], tokens[:-1]]) if len(tokens) else tokens.copy()
    right = np.concatenate([tokens[1:], [_EDGE]]) if len(tokens) else tokens.copy()
    filled = np.diff(bounds) > 0
    left[bounds[:-1][filled]] = _EDGE
    right[bounds[1:][filled] - 1] = _EDGE
    return (left * CLASSES + right) * CLASSES + tokens


def corpus_counts(docs: DataFrame, cells: Callable[[pa.Array], np.ndarray], size: int) -> np.ndarray:
    """How often each of ``size`` cells occurs in all texts.

    Tasks send one row for each cell they met; at most ``size`` rows reach the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(cells(batch.column(0)), minlength=size)
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(total[met])], ["cell", "n"])

    rows = docs.select("text").mapInArrow(count, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(size)
    total[rows["cell"].to_numpy()] = rows["n"].to_numpy()
    return total


def total_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def byte_cuts(texts: pa.Array, size: int) -> np.ndarray:
    """Rows at which to cut ``texts`` so that no part exceeds ``size`` bytes by more than a text."""
    lengths = byte_lengths(texts)
    part = (np.cumsum(lengths) - lengths) // size
    return np.concatenate([[0], np.flatnonzero(np.diff(part)) + 1, [len(texts)]])


def in_blocks(docs: DataFrame, block: str) -> DataFrame:
    """``docs`` with the number of the block of texts that each row belongs to.

    The rows are written to the cluster's shared folder as a table bucketed by block, so that
    later steps group them without a shuffle.
    """
    spark, text = docs.sparkSession, docs.columns.index("text")

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, sofar = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            ends = sofar + np.cumsum(byte_lengths(batch.column(text)))
            starts = np.concatenate([[sofar], ends[:-1]])[: len(ends)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(first + starts // BLOCK_BYTES)], [*batch.schema.names, block])
            sofar = ends[-1] if len(ends) else sofar

    rows = docs.mapInArrow(numbered, T.StructType([*docs.schema.fields, T.StructField(block, T.LongType())]))
    buckets = min(2 * total_bytes(docs) // BLOCK_BYTES + 1, MOST_BUCKETS)
    name = f"scored_texts_{uuid.uuid4().hex}"
    rows.write.bucketBy(buckets, block).sortBy(block).option("path", output_path(spark, "corpus", name)).saveAsTable(name)
    return spark.table(name)


def block_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all words and pairs of neighbours in ``texts``, ascending, and how often each occurs."""
    held, cuts = [np.zeros(0, np.uint64)], byte_cuts(texts, BATCH_BYTES)
    for start, end in zip(cuts[:-1], cuts[1:]):
        word, _, bounds = hashed_tokens(texts.slice(start, end - start))
        pairs, inside = pair_keys(word, bounds)
        held += [word, pairs[inside]]
    return np.unique(np.concatenate(held), return_counts=True)


def packed(values: np.ndarray) -> bytes:
    """64-bit ``values`` byte place by byte place, which compresses well if they are small or sorted."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: pa.Scalar, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data.as_buffer(), np.uint8).reshape(8, -1).T).view(kind).ravel()


def key_counts(texts: DataFrame, block: str, shards: int) -> DataFrame:
    """Keys of each block with their counts, cut into ``shards`` ranges of keys."""
    starts = np.arange(shards, dtype=np.uint64) * np.uint64(((1 << 64) - 1) // shards)

    def counted(rows: pa.Table) -> pa.Table:
        keys, n = block_keys(rows["text"].combine_chunks())
        cuts = np.append(np.searchsorted(keys, starts), len(keys))
        filled = np.flatnonzero(np.diff(cuts))
        part = lambda values: pa.array([packed(values[cuts[i] : cuts[i + 1]]) for i in filled], pa.binary())
        return pa.table([pa.array([rows[block][0].as_py()] * len(filled), pa.int64()), pa.array(filled), part(keys), part(n)], ["block", "shard", "keys", "n"])

    return texts.select("text", block).groupBy(block).applyInArrow(counted, "block bigint, shard bigint, keys binary, n binary")


def corpus_totals(counts: DataFrame, evidence: Column, itself: int) -> DataFrame:
    """For the keys of each block and shard, in their order, the count in all rows with ``evidence``, less ``itself``.

    A key has one entry a block at most, so even the most frequent word leaves a shard small.
    Rows without a block only count.
    """

    def summed(rows: pa.Table) -> pa.Table:
        keys = [unpacked(k, np.uint64) for k in rows["keys"]]
        n = [unpacked(n, np.int64) * counts for n, counts in zip(rows["n"], rows["evidence"].to_pylist())]
        _, place = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.bincount(place, np.concatenate(n)).astype(np.int64) - itself
        ends = np.cumsum([len(k) for k in keys])
        asked = [i for i, b in enumerate(rows["block"].to_pylist()) if b is not None]
        answers = [packed(total[place[ends[i] - len(keys[i]) : ends[i]]]) for i in asked]
        return pa.table([rows["block"].take(asked), rows["shard"].take(asked), pa.array(answers, pa.binary())], ["block", "shard", "n"])

    return counts.withColumn("evidence", evidence.cast("int")).groupBy("shard").applyInArrow(summed, "block bigint, shard bigint, n binary")


def frequent_words(docs: DataFrame, size: int = _FREQUENT) -> np.ndarray:
    """Hashes of the ``size`` most frequent words, ascending."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, n = np.unique(hashed_tokens(batch.column(0))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    words = docs.select("text").mapInArrow(counted, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    top = words.orderBy(F.desc("n"), "word").limit(size).toArrow()
    return np.sort(top["word"].to_numpy().astype(np.int64).view(np.uint64))


def train_window_network(counts: np.ndarray, width: int = 32, epochs: int = 30, rate: float = 0.01) -> np.ndarray:
    """Log-probability of each token class for each pair of neighbours.

    One hidden layer over the embeddings of both neighbours, trained on weighted counts
    [left, right, token] by mini-batches with Adam.
    """
    rng = np.random.default_rng(0)
    classes = counts.shape[0]
    shapes = [(classes, width), (classes, width), (width, classes), (classes,)]
    weights = [rng.normal(0, 0.1, s).astype(np.float32) for s in shapes]
    weights[3] = np.log(counts.sum(axis=(0, 1)) + 1).astype(np.float32)
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    flat = counts.reshape(-1, classes).astype(np.float32)
    seen = np.flatnonzero(flat.sum(axis=1))
    step = 0

    def forward(context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.tanh(weights[0][context // classes] + weights[1][context % classes])
        logits = hidden @ weights[2] + weights[3]
        logits -= logits.max(axis=1, keepdims=True)
        return hidden, logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))

    for epoch in range(epochs):
        for context in np.array_split(rng.permutation(seen), max(1, len(seen) // 512)):
            if not len(context):
                continue
            step += 1
            hidden, log_p = forward(context)
            target = flat[context]
            mass = target.sum(axis=1, keepdims=True)
            error = (np.exp(log_p) * mass - target) / mass.sum()
            back = (error @ weights[2].T) * (1 - hidden**2)
            slopes = [np.zeros_like(weights[0]), np.zeros_like(weights[1]), hidden.T @ error, error.sum(axis=0)]
            np.add.at(slopes[0], context // classes, back)
            np.add.at(slopes[1], context % classes, back)
            for w, g, (m, v) in zip(weights, slopes, moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (1 - epoch / epochs) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return np.concatenate([forward(part)[1] for part in np.array_split(np.arange(classes**2), 16)]).reshape(counts.shape)


def fit_window_model(docs: DataFrame) -> WindowModel:
    """Count windows of word classes over the whole texts of ``docs`` and train on the totals."""
    prepare_batches(docs.sparkSession)
    frequent = frequent_words(docs)

    def cells(texts: pa.Array) -> np.ndarray:
        word, ending, bounds = hashed_tokens(texts)
        return windows(classes_of(frequent, word, ending), bounds)

    counts = corpus_counts(docs, cells, CLASSES**3).reshape((CLASSES,) * 3)
    return WindowModel(frequent, counts.sum(axis=(0, 1)), train_window_network(counts).astype(np.float32))


def token_log_likelihoods(model: WindowModel, texts: pa.Array, count: Callable[[np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Log-probability of each token given both neighbours, and the bounds of the texts.

    ``count`` tells how often words and pairs occur elsewhere in the corpus.
    """
    word, ending, bounds = hashed_tokens(texts)
    token_class = classes_of(model.frequent, word, ending)
    pairs, inside = pair_keys(word, bounds)
    alone, paired = count(word), np.append(count(pairs) * inside, 0.0)
    share = np.where(token_class <= _FREQUENT, 1.0, (alone + 0.5) / (model.class_size[token_class] + 1))
    by_class = np.exp(model.log_class.reshape(-1)[windows(token_class, bounds)].astype(float)) * share
    known = np.concatenate([[1.0], np.maximum(alone, 1.0), [1.0]])
    by_neighbours = (paired[:-1] / known[:-2] + paired[1:] / known[2:]) / 2
    return np.log(NETWORK_WEIGHT * by_class + (1 - NETWORK_WEIGHT) * np.minimum(by_neighbours, 1.0)), bounds


def score_documents(docs: DataFrame, corpus: DataFrame | None = None) -> DataFrame:
    """``docs`` with ``n_tokens``, ``log_likelihood`` and ``mean_log_likelihood``.

    Each token of the whole text is predicted from both sides by a model of the whole
    ``corpus``; the natural logs of the conditional probabilities are summed. Without a
    ``corpus`` the model is one of ``docs``, and an occurrence does not count as evidence for
    itself. Null, empty and blank texts have no tokens, a sum of 0 and a null mean. Repeated
    rows score alike. Columns of these names in the input are replaced.
    """
    spark = docs.sparkSession
    prepare_batches(spark)
    docs = docs.drop(*SCORES)
    block = unused_name(docs, "block")
    texts = in_blocks(docs, block)
    model = spark.sparkContext.broadcast(fit_window_model(texts if corpus is None else corpus))  # 8 MB, whatever the corpus
    sources = [texts] if corpus is None else [texts, in_blocks(corpus.select("text"), block)]
    shards = sum(map(total_bytes, sources)) // SHARD_BYTES + 1
    counts = key_counts(texts, block, shards)
    if corpus is None:
        totals = corpus_totals(counts, F.lit(True), itself=1)
    else:
        elsewhere = key_counts(sources[1], block, shards).withColumn("block", F.lit(None).cast("bigint"))
        totals = corpus_totals(counts.union(elsewhere), F.col("block").isNull(), itself=0)

    def scored(rows: pa.Table, totals: pa.Table) -> pa.Table:
        keys, _ = block_keys(rows["text"].combine_chunks())
        n = [unpacked(part, np.int64) for part in totals.sort_by("shard")["n"]]
        n = np.concatenate(n).astype(float) if n else np.zeros(0)

        def count(wanted: np.ndarray) -> np.ndarray:
            if not len(keys):
                return np.zeros(len(wanted))
            place = np.searchsorted(keys, wanted).clip(max=len(keys) - 1)
            return np.where(keys[place] == wanted, n[place], 0.0)

        column = rows["text"].combine_chunks()
        cuts, sizes, sums = byte_cuts(column, BATCH_BYTES), [], []
        for start, end in zip(cuts[:-1], cuts[1:]):
            logs, bounds = token_log_likelihoods(model.value, column.slice(start, end - start), count)
            upto = np.concatenate([[0.0], np.cumsum(logs)])[bounds]
            sizes.append(np.diff(bounds))
            sums.append(np.diff(upto))
        size, total = np.concatenate(sizes), np.concatenate(sums)
        mean = pa.array(total / np.maximum(size, 1), mask=size == 0)
        held = rows.drop_columns([block])
        return pa.table([*held.columns, pa.array(size), pa.array(total), mean], [*held.column_names, *SCORES])

    schema = T.StructType([*docs.schema.fields, *(T.StructField(name, kind) for name, kind in SCORES.items())])
    return texts.groupBy(block).cogroup(totals.groupBy("block")).applyInArrow(scored, schema)
