"""Words, hashes and staging shared by the corpus operators.

Texts arrive in Python tasks as Arrow columns. The functions here work on the
bytes of a whole batch at once, so no text becomes a Python string only to be
split into words.
"""

from __future__ import annotations

import functools
import uuid

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aircal.config import output_path

# A batch of texts is handled with arrays of some 30 bytes per text byte.
BATCH_BYTES = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))


@functools.lru_cache(maxsize=4)
def _powers(base: int, length: int) -> np.ndarray:
    powers = np.full(length, base, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def powers(base: int, length: int) -> np.ndarray:
    """``base ** 0, base ** 1, ...`` modulo 2**64."""
    return _powers(base, (length >> 20) + 1 << 20)[:length]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts laid end to end, and where each text starts and ends.

    A null text counts as an empty one.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data else np.zeros(0, np.uint8)
    return data, bounds - bounds[0]


def word_spans(data: np.ndarray, bounds: np.ndarray, inside: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends (exclusive) of all maximal runs of word bytes; none crosses two texts.

    ``inside`` marks the word bytes; by default everything but ASCII white space.
    """
    inside = ~SPACE[data] if inside is None else inside
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
    after = np.concatenate([inside[1:], [False]]) if len(data) else inside
    return np.flatnonzero(inside & (~before | edge[:-1])), np.flatnonzero(inside & (~after | edge[1:])) + 1


def hash_spans(data: np.ndarray, *spans: tuple[np.ndarray, np.ndarray]) -> list[np.ndarray]:
    """64-bit hashes of byte ranges, for each pair of starts and ends; A to Z count as a to z."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[LOWER[data]] * powers(_BASE, len(data)), out=sums[1:])
    back = powers(_BASE_INVERSE, len(data) + 1)
    return [mix((sums[ends] - sums[starts]) * back[starts]) for starts, ends in spans]


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of each word, and the word numbers at which the texts start and end.

    Words are separated by ASCII white space.
    """
    data, bounds = text_bytes(texts)
    starts, ends = word_spans(data, bounds)
    return hash_spans(data, (starts, ends))[0], np.searchsorted(starts, bounds)


def word_column(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words as they stand, and the word numbers at which the texts start and end."""
    data, bounds = text_bytes(texts)
    starts, ends = word_spans(data, bounds)
    offsets = np.concatenate([np.zeros(1, np.int64), np.cumsum(ends - starts)])
    held = [None, pa.py_buffer(offsets), pa.py_buffer(data[~SPACE[data]])]
    return pa.Array.from_buffers(pa.large_string(), len(starts), held), np.searchsorted(starts, bounds)


def joined_words(words: pa.Array, kept: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The ``kept`` words of each text, joined by one space."""
    ends = np.concatenate([[0], np.cumsum(kept)])[bounds]
    return pc.binary_join(pa.LargeListArray.from_arrays(ends, words.filter(pa.array(kept))), pa.scalar(" ", pa.large_string()))


def sampled(rows: DataFrame, size: int) -> DataFrame:
    """At most ``size`` rows, picked by a hash of ``doc_id``: the same ones in every run."""
    return rows.where("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)


def prepare_batches(spark: SparkSession) -> None:
    """Bound the memory of Python tasks by bytes, not by a number of texts."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written below the cluster's shared folder and read again.

    This cuts the lineage with a copy that outlives lost executors.
    """
    path = output_path(df.sparkSession, "corpus", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores put before it until no column of ``df`` has it."""
    while name.lower() in (c.lower() for c in df.columns):
        name = f"_{name}"
    return name
