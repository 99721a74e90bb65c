"""Draws documents that read like a target text, with chances that follow their likeness.

Features are word sequences, counted in hashed buckets. A bucket gains by how much more
often the target has it than the corpus, and a document's weight is the sum of its gains.
Gumbel noise added to the weights turns the highest scores into a draw without replacement.

In a task, the sequences of a batch are interned: an open-addressed table is probed with
their xxhash64 values, and equal values are compared byte by byte. A slot holds the bucket
of its sequence, worked out once, and its count. Each occurrence keeps the number of its
slot, through which it gathers its gain.
"""

from __future__ import annotations

import functools
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aircal.llm.words import LOWER, prepare_batches, staged, text_bytes, word_spans

BUCKETS = 10_000
LONGEST = 3  # words in a sequence
SEED = 42
LEAST_WORDS = 20
PERCENT = 5

_INSIDE = np.array([c >= 128 or chr(c).isalnum() for c in range(256)])
_SCORE_BLOCK = 256
MEASURES = T.StructType([T.StructField(n, T.LongType()) for n in ("n_words", "n_features", "weight")])


# Multipliers of the xxhash64 function.
_P1, _P2, _P3, _P4, _P5 = map(np.uint64, (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))


def _turned(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def xxhash64(*blocks: np.ndarray) -> np.ndarray:
    """xxhash64 of the keys whose first, second and third eight bytes the arrays hold."""
    h = np.full(len(blocks[0]), _P5 + np.uint64(8 * len(blocks)))
    for block in blocks:
        h = _turned(h ^ (_turned(block * _P2, 31) * _P1), 27) * _P1 + _P4
    h = (h ^ (h >> np.uint64(33))) * _P2
    h = (h ^ (h >> np.uint64(29))) * _P3
    return h ^ (h >> np.uint64(32))


def _checksum_tables() -> np.ndarray:
    """For each value of two bytes, its part in a CRC-32 when 6, 4, 2 or no bytes follow."""
    table = np.arange(1 << 16, dtype=np.uint32)
    for _ in range(16):
        table = (table >> 1) ^ (np.uint32(0xEDB88320) * (table & 1))
    tables = [table]
    for _ in range(3):
        tables.append((tables[-1] >> 16) ^ table[tables[-1] & 0xFFFF])
    return np.stack(tables[::-1])


_CRC = _checksum_tables()


class Sequences:
    """All runs of one to ``LONGEST`` words of some texts, lower-cased and joined by a space."""

    def __init__(self, texts: pa.Array):
        data, bounds = text_bytes(texts)
        inside = _INSIDE[data]
        starts, ends = word_spans(data, bounds, inside)
        sizes = ends - starts
        self.bounds = np.searchsorted(starts, bounds)
        starts = np.cumsum(sizes + 1) - sizes - 1
        # Words lie end to end with one space after each; eight more bytes can be read.
        spaced = np.full(int(sizes.sum()) + len(sizes) + 8, 32, np.uint8)
        spaced[np.arange(int(sizes.sum())) + np.repeat(np.arange(len(sizes)), sizes)] = LOWER[data[inside]]
        self.bytes = spaced.tobytes()
        text = np.repeat(np.arange(len(texts)), np.diff(self.bounds))
        runs = [np.flatnonzero(text[n:] == text[: len(text) - n]) for n in range(LONGEST)]
        self.starts = np.concatenate([starts[first] for first in runs])
        self.sizes = np.concatenate([(starts + sizes)[first + n] for n, first in enumerate(runs)]) - self.starts
        self.text = np.concatenate([text[first] for first in runs])

    def equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether sequences ``a`` and ``b`` have the same bytes, eight at a time."""
        blocks = np.ndarray(len(self.bytes) - 7, "<u8", self.bytes, strides=1)
        same, at = self.sizes[a] == self.sizes[b], 0
        left = np.flatnonzero(same & (a != b))
        while len(left):
            rest = np.minimum(self.sizes[a[left]] - at, 8)
            differs = (blocks[self.starts[a[left]] + at] ^ blocks[self.starts[b[left]] + at]) << (64 - 8 * rest).astype(np.uint64)
            same[left[differs != 0]] = False
            at += 8
            left = left[(differs == 0) & (self.sizes[a[left]] > at)]
        return same

    def keys(self) -> np.ndarray:
        """xxhash64 value of each sequence; short ones are filled up to whole blocks first."""
        blocks = np.ndarray(len(self.bytes) - 7, "<u8", self.bytes, strides=1)
        n_blocks = (self.sizes + 7) // 8
        keys = np.empty(len(self.sizes), np.uint64)
        for n in range(1, 4):
            short = np.flatnonzero(n_blocks == n)
            starts, unused = self.starts[short], (64 * n - 8 * self.sizes[short]).astype(np.uint64)
            read = [blocks[starts + 8 * k] for k in range(n)]
            keys[short] = xxhash64(*read[:-1], read[-1] << unused)
        for i in np.flatnonzero(n_blocks > 3).tolist():
            keys[i] = xxhash.xxh64_intdigest(self.bytes[self.starts[i] : self.starts[i] + self.sizes[i]])
        return keys

    def checksums(self, which: np.ndarray) -> np.ndarray:
        """CRC-32 of the given sequences, eight bytes of all of them at a time.

        Zeros put before a sequence don't change its checksum once the starting value is
        mixed into its first four bytes, so all can end at the end of a block.
        """
        blocks = np.ndarray(len(self.bytes) - 7, "<u8", self.bytes, strides=1)
        starts, sizes, sums = self.starts[which], self.sizes[which], np.zeros(len(which), np.uint32)
        head = (sizes - 1) % 8 + 1
        left, at = np.arange(len(which)), np.zeros(len(which), np.int64)
        unused = (64 - 8 * head).astype(np.uint64)
        block = (blocks[starts] ^ np.uint64(0xFFFFFFFF)) << unused
        while len(left):
            block ^= sums[left]
            parts = block.view("<u2").reshape(-1, 4)
            sums[left] = functools.reduce(np.bitwise_xor, (table.take(parts[:, k]) for k, table in enumerate(_CRC)))
            at[left] += np.where(at[left] == 0, head[left], 8)
            left = left[at[left] < sizes[left]]
            spilt = np.where((at[left] == head[left]) & (head[left] < 4), 8 * head[left], 32).astype(np.uint64)
            block = blocks[starts[left] + at[left]] ^ (np.uint64(0xFFFFFFFF) >> spilt)
        for i in np.flatnonzero(sizes < 4).tolist():
            sums[i] = ~np.uint32(zlib.crc32(self.bytes[starts[i] : starts[i] + sizes[i]]))
        return ~sums

    def intern(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Slot of each occurrence, and bucket and count of each slot."""
        keys, n = self.keys(), len(self.starts)
        size = 1 << (2 * n).bit_length()
        holder, slots = np.full(size, -1), (keys & np.uint64(size - 1)).astype(np.int64)
        left = np.arange(n)
        while len(left):
            at = slots[left]
            free = holder[at] < 0
            holder[at[free]] = left[free]  # of several claims to a slot one stands
            held = holder[at]
            moves = keys[held] != keys[left]
            moves[~moves] = ~self.equal(held[~moves], left[~moves])
            left = left[moves]
            slots[left] = (slots[left] + 1) % size
        buckets, used = np.zeros(size, np.int64), np.flatnonzero(holder >= 0)
        buckets[used] = self.checksums(holder[used]) % BUCKETS
        return slots, buckets, np.bincount(slots, minlength=size)


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """Occurrences per bucket in the whole column ``text``; each task sends one row a bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            _, buckets, counts = Sequences(batch["text"]).intern()
            np.add.at(total, buckets, counts)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], ["bucket", "n"])

    found = texts.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(BUCKETS, np.int64)
    for row in found.collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log of each bucket's share in the target over that in the corpus.

    One occurrence is added to every bucket on both sides; logs are rounded down.
    """
    s_all, t_all = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * s_all / ((s + 1.0) * t_all))) for s, t in zip(corpus.tolist(), target.tolist())])


def _measured(gains: np.ndarray) -> Column:
    @F.arrow_udf(MEASURES)
    def measured(texts: pa.Array) -> pa.Array:
        found = Sequences(texts)
        slots, buckets, _ = found.intern()
        weights = np.zeros(len(texts), np.int64)
        np.add.at(weights, found.text, gains[buckets][slots])
        counts = np.diff(found.bounds), np.bincount(found.text, minlength=len(texts)), weights
        return pa.StructArray.from_arrays([pa.array(c.astype(np.int64)) for c in counts], MEASURES.names)

    return measured("text")


def gumbel(doc_id: Column, seed: int) -> Column:
    """1000 times a Gumbel variate that depends on the id and the seed alone, rounded down."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    h = F.conv(F.left(F.sha2(name.cast("binary"), 256), F.lit(8)), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))


def ranked(scored: DataFrame, percent: int) -> DataFrame:
    """``scored`` with ``rank`` where a row is among the highest ``percent`` of eligible scores.

    Scores are counted first. How many lie above a score follows from sums over blocks of
    neighbouring scores, so that no task sorts all rows.
    """
    counts = scored.where("eligible").groupBy("score").count().withColumn("block", F.floor(F.col("score") / _SCORE_BLOCK))
    before = lambda window: F.coalesce(F.sum("n").over(window.orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    blocks = counts.groupBy(F.col("block").alias("at")).agg(F.sum("count").alias("n"))
    blocks = blocks.select(F.col("at").alias("block"), before(Window.partitionBy()).alias("blocks_above"))
    above = counts.select("block", F.col("score").alias("at"), F.col("count").alias("n")).withColumn("above", before(Window.partitionBy("block")))
    above = above.join(blocks, "block").select(F.col("at").alias("score"), (F.col("above") + F.col("blocks_above")).alias("above"))
    drawn = scored.where("eligible").count() * percent // 100
    place = F.col("above") + F.row_number().over(Window.partitionBy("score", "eligible").orderBy("doc_id"))
    return (
        scored.join(above.where(F.col("above") < drawn), "score", "left")
        .withColumn("rank", F.when(F.col("eligible"), place).cast("bigint"))
        .withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
        .drop("above")
    )


def draw_by_importance(docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score``, ``rank``.

    ``target`` has a column ``text``. Words are lower-cased runs of letters and digits, with
    all characters beyond ASCII among the letters. Of the documents with at least 20 words,
    ``percent`` of a hundred are drawn, those of the highest scores, and ranked from 1; ties
    go to the smaller ``doc_id``. Others have no rank. Null and empty texts have no features
    and weight 0. A null id counts as an empty name and comes first among ties; repeated
    rows are drawn one by one. An empty target gives weights that favour rare buckets.
    """
    prepare_batches(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    measured = staged(docs.select("doc_id", _measured(gains).alias("m")).select("doc_id", "m.*"), "weights")
    scored = measured.withColumns({"score": F.col("weight") + gumbel(F.col("doc_id"), seed), "eligible": F.col("n_words") >= LEAST_WORDS})
    return ranked(scored, percent).select("doc_id", "n_words", "n_features", "weight", "score", "rank")
