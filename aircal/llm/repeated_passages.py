"""Removes passages that stood earlier in the corpus, by suffix trees over its words.

A suffix is a text from some word on. A tree of suffixes has a node wherever they part, and
the leaves below a node at least a window deep are the occurrences of a repeated passage.
All but the earliest go. Only nodes of that depth matter, so suffixes end there.

Equal windows share the word sequence with the least hash in them. It decides which task
they go to, and neighbouring windows with the same one travel as one piece of text. Pieces
whose sequence occurs nowhere else hold no repeat and stay behind. A task splits the
suffixes of its pieces by their first words, by more of them where many agree, until each
group fits a bounded tree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aircal.llm.words import hash_spans, joined_words, mix, prepare_batches, staged, text_bytes, unused_name, word_column, word_spans

WINDOW = 20
TREE_LEAVES = 1 << 16

_SEQUENCE = 6  # words in the sequences that bring equal windows together
PIECES = "place bigint, start int, windows int, key bigint, n int"
RANGES = "place bigint, start int, end int"
FOUND = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("kept", T.StringType())])


def pieces(texts: pa.Array, window: int) -> tuple[np.ndarray, ...]:
    """Neighbouring windows with the same least sequence, for all texts.

    Returns for each piece the text's number, the first window, the number of windows, the
    sequence's hash, and how often the sequence occurs in the piece.
    """
    data, bounds = text_bytes(texts)
    starts, ends = word_spans(data, bounds)
    bounds = np.searchsorted(starts, bounds)
    if len(starts) < window:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    one = hash_spans(data, (starts, ends))[0]
    two = mix(one[:-1] * np.uint64(3) + one[1:])
    four = mix(two[:-2] * np.uint64(3) + two[2:])
    sequences = mix(four[:-2] * np.uint64(3) + two[4:])
    held, span, least = window - _SEQUENCE + 1, 1, sequences
    while 2 * span <= held:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    least = np.minimum(least[: len(least) - held + span], least[held - span :])
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    inside = text[: len(least)] == text[window - 1 :]
    new = inside.copy()
    new[1:] &= (least[1:] != least[:-1]) | ~inside[:-1]
    first = np.flatnonzero(new)
    windows = np.add.reduceat(inside, first, dtype=np.int64) if len(first) else first
    key = least[first]
    entering = np.concatenate([[0], np.cumsum(sequences[held - 1 :] == least)])
    n = entering[first + windows] - entering[first] + (sequences[first[:, None] + np.arange(held - 1)] == key[:, None]).sum(axis=1)
    return text[first], first - bounds[text[first]], windows, key.view(np.int64), n


def subtrees(words: np.ndarray, suffixes: np.ndarray, depth: int, leaves: int) -> Iterator[tuple[np.ndarray, int]]:
    """Split suffixes into groups that share a prefix; yields each with the prefix's length.

    Groups have at most twice ``leaves`` suffixes, or agree in all ``depth`` words.
    """
    waiting = [(suffixes, 0)]
    while waiting:
        group, length = waiting.pop()
        if len(group) <= leaves or length == depth:
            yield group, length
            continue
        following = words[group + length]
        order = np.argsort(following, kind="stable")
        group = group[order]
        first = np.concatenate([[0], np.flatnonzero(np.diff(following[order])) + 1])
        large = np.diff(np.append(first, len(group))) > leaves
        # Small neighbours stay together; a large one goes on alone with a longer prefix.
        cut = np.ones(len(first), bool)
        cut[1:] = (np.diff(first // leaves) > 0) | large[1:] | large[:-1]
        for a, b, deeper in zip(first[cut], np.append(first[cut][1:], len(group)), large[cut]):
            if deeper:
                waiting.append((group[a:b], length + 1))
            else:
                yield group[a:b], length


def repeats(words: np.ndarray, suffixes: np.ndarray, depth: int, leaves: int = TREE_LEAVES) -> np.ndarray:
    """For each suffix, whether one before it has the same first ``depth`` words.

    ``suffixes`` are ascending places in ``words``.
    """
    again = np.zeros(len(words), bool)
    for group, length in subtrees(words, suffixes, depth, leaves):
        labels = words[group[:, None] + np.arange(length, depth)]
        order = np.lexsort(labels.T[::-1]) if length < depth else np.arange(len(group))
        labels, group = labels[order], group[order]
        parted = np.concatenate([[True], (labels[1:] != labels[:-1]).any(axis=1)])
        earliest = np.minimum.reduceat(group, np.flatnonzero(parted))
        again[group] = group > earliest[np.cumsum(parted) - 1]
    return again[suffixes]


def first_copies(rows: pa.Table) -> pa.Table:
    """Of rows with equal ``text``, the first by ``place`` and ``start``, in that order."""
    rows = rows.sort_by([("place", "ascending"), ("start", "ascending")]).combine_chunks()
    codes = rows["text"].combine_chunks().dictionary_encode().indices.to_numpy()
    return rows.take(np.sort(np.unique(codes, return_index=True)[1]))


def new_windows(rows: pa.Table, window: int) -> pa.RecordBatch:
    """Ranges of windows that no earlier one among the pieces of text equals."""
    rows = first_copies(rows)
    words, bounds = word_column(rows["text"].combine_chunks())
    row = np.repeat(np.arange(len(rows)), np.diff(bounds))
    starts = np.flatnonzero(row[: max(0, len(row) - window + 1)] == row[window - 1 :])
    fresh = starts[~repeats(words.dictionary_encode().indices.to_numpy(), starts, window)]
    edge = np.ones(len(fresh) + 1, bool)
    edge[1:-1] = (np.diff(fresh) != 1) | (np.diff(row[fresh]) != 0)
    first, last = fresh[edge[:-1]], fresh[edge[1:]]
    at = row[first]
    offset = rows["start"].to_numpy()[at] - bounds[at]
    columns = rows["place"].to_numpy()[at], (first + offset).astype(np.int32), (last + offset + 1).astype(np.int32)
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["place", "start", "end"])


def _without(texts: pa.Array, ranges: pa.Array, window: int) -> pa.Array:
    """Texts without the words of repeated windows: those of ranges that aren't taken back."""
    words, bounds = word_column(texts)
    change = np.zeros(len(words) + 1, np.int64)
    listed = ranges.flatten()
    base = np.repeat(bounds[:-1], ranges.value_lengths().fill_null(0).to_numpy())
    for name, sign in (("start", 1), ("end", -1)):
        np.add.at(change, base + listed.field(name).to_numpy(), sign * listed.field("sign").to_numpy())
    windows = np.cumsum(np.concatenate([np.zeros(window, np.int64), np.cumsum(change[:-1]) > 0]))
    kept = windows[window:] == windows[:-window]
    counts = np.concatenate([[0], np.cumsum(~kept)])[bounds]
    return pa.StructArray.from_arrays([pa.array(np.diff(bounds)), pa.array(np.diff(counts)), joined_words(words, kept, bounds).cast(pa.string())], FOUND.names)


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept``, the words left, joined by a space.

    Words are separated by ASCII white space. A word goes if it lies in any ``window`` words
    in a row that also start earlier: in a text of a smaller ``doc_id``, or before in the
    same text. What goes is judged on whole texts, not on what is left of them. Rows that
    repeat a ``doc_id`` must hold the same text; they count once and get the same result.
    Texts without an id come first, in no promised order. Null, empty and blank texts have
    no words. Input columns of these names are replaced.
    """
    if window < _SEQUENCE:
        raise ValueError(f"a window has at least {_SEQUENCE} words")
    prepare_batches(docs.sparkSession)
    place, held, ranges = (unused_name(docs, name) for name in ("place", "pieces", "ranges"))
    # Texts without an id get places below all ids, told apart by their hashes.
    unnamed = F.lit(-(1 << 62)) - F.shiftrightunsigned(F.xxhash64("text"), 2)
    placed = docs.withColumn(place, F.coalesce(F.col("doc_id").cast("bigint"), unnamed))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, start, windows, key, n = pieces(batch["text"], window)
            columns = [batch["place"].take(pa.array(text)), *(pa.array(c.astype(t)) for c, t in ((start, np.int32), (windows, np.int32), (key, np.int64), (n, np.int32)))]
            yield pa.RecordBatch.from_arrays(columns, ["place", "start", "windows", "key", "n"])

    def spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch["text"])
            starts, ends = word_spans(data, bounds)
            listed, row = batch[held].flatten(), np.repeat(np.arange(batch.num_rows), batch[held].value_lengths().to_numpy())
            first = np.searchsorted(starts, bounds)[row] + listed.field("start").to_numpy()
            last = first + listed.field("windows").to_numpy() + window - 2
            raw = data.tobytes()
            text = pa.array([raw[a:b] for a, b in zip(starts[first].tolist(), ends[last].tolist())], pa.binary()).cast(pa.string())
            rows = pa.table({"key": listed.field("key"), "place": batch[place].take(pa.array(row)), "start": listed.field("start"), "text": text})
            yield from first_copies(rows).to_batches()

    def planted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = [b for b in batches if b.num_rows]
        if filled:
            yield new_windows(pa.Table.from_batches(filled), window)

    @F.arrow_udf(FOUND)
    def without(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        return _without(texts, ranges, window)

    cut_up = staged(placed.select(F.col(place).alias("place"), "text").mapInArrow(cut, PIECES), "pieces")
    recurring = cut_up.groupBy("key").agg(F.sum("n").alias("n")).where("n > 1").select("key")
    repeated = staged(cut_up.join(recurring, "key", "left_semi").groupBy("place").agg(F.collect_set(F.struct("start", "windows", "key")).alias("pieces")), "pieces")
    # Both joins read the same columns of the texts, so Spark shuffles these once.
    spelt = placed.join(repeated.toDF(place, held), place).mapInArrow(spelled, "key bigint, place bigint, start int, text string")
    fresh = spelt.repartition("key").mapInArrow(planted, RANGES)
    found = repeated.select("place", F.inline("pieces")).select("place", "start", (F.col("start") + F.col("windows")).alias("end"), F.lit(1).alias("sign"))
    found = found.union(fresh.select("place", "start", "end", F.lit(-1))).groupBy("place").agg(F.collect_list(F.struct("start", "end", "sign")))
    rest = [c for c in docs.columns if c not in FOUND.names]
    return placed.join(found.toDF(place, ranges), place, "left").select(*rest, F.inline(F.array(without("text", ranges))))
