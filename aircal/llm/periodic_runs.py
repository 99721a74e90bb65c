"""Stretches in which a text repeats itself at once, such as one list printed four times.

A run of period ``q`` is a diagonal: its words equal the words ``q`` places on. Runs are
long, so a diagonal has a least length, and an index of word sequences of just that length
meets every run. Within a run, the next occurrence of such a sequence lies one period on;
only neighbouring occurrences have to be looked at, and these seeds are then extended both
ways. A table of how far each lag is covered keeps a run from being extended twice.

The least length grows with the period. One index serves all periods from ``q`` up to the
length of its sequences, three times as many; the next one starts from there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aircal.llm.words import joined_words, mix, prepare_batches, word_column

LEAST_WORDS = 6
LEAST_PERIODS = 4

RUN = T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "period")])
FOUND = T.StructType([T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed", T.StringType())])


def least_length(period: int) -> int:
    return max(LEAST_WORDS, LEAST_PERIODS * period)


def common_prefix(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading values two arrays share, read in growing blocks."""
    most, done, size = min(len(a), len(b)), 0, 32
    while done < most:
        block = slice(done, min(done + size, most))
        differs = a[block] != b[block]
        if differs.any():
            return done + int(differs.argmax())
        done, size = block.stop, size * 4
    return most


def seeds(sequences: np.ndarray, places: np.ndarray, owner: np.ndarray, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Neighbouring occurrences of a sequence in one text, ``low`` to ``high`` places apart.

    Returns lags and places in that order. Of seeds in a row on one diagonal, the first.
    """
    order = np.argsort(sequences, kind="stable")
    same = sequences[order[1:]] == sequences[order[:-1]]
    at, after = places[order[:-1][same]], places[order[1:][same]]
    lag = after - at
    fits = (lag >= low) & (lag <= high) & (owner[at] == owner[after])
    at, lag = at[fits], lag[fits]
    order = np.lexsort((at, lag))
    at, lag = at[order], lag[order]
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) != 1) | (np.diff(lag) != 0)
    return lag[new], at[new]


def find_runs(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """All runs as rows of text number, start, length and period, in that order.

    ``words`` are numbers that tell words apart, those of text ``i`` lying from
    ``bounds[i]`` to ``bounds[i + 1]``.
    """
    sizes = np.diff(bounds)
    owner = np.repeat(np.arange(len(sizes)), sizes + 1)
    # A symbol of its own closes each text, so nothing extends from one into the next.
    ends = bounds[1:] + np.arange(len(sizes))
    symbols = np.empty(len(owner), np.int64)
    symbols[ends] = -1 - np.arange(len(sizes))
    inside = np.ones(len(owner), bool)
    inside[ends] = False
    symbols[inside] = words
    found, covered = [], {}
    hashes, span, low = mix(symbols.astype(np.uint64)), 1, 1
    while least_length(low) <= sizes.max(initial=0):
        size = least_length(low) - low
        while 2 * span <= size:
            hashes, span = mix(hashes[:-span] * np.uint64(3) + hashes[span:]), 2 * span
        places = np.flatnonzero((sizes >= least_length(low))[owner])
        places = places[places + size <= len(symbols)]
        sequences = mix(hashes[places] * np.uint64(5) + hashes[places + size - span])
        for lag, at in zip(*(x.tolist() for x in seeds(sequences, places, owner, low, size))):
            if at < covered.get(lag, 0):
                continue
            start = at + 1 - common_prefix(symbols[at::-1], symbols[at + lag :: -1])
            covered[lag] = end = at + common_prefix(symbols[at:], symbols[at + lag :])
            if end + lag - start >= least_length(lag):
                found.append((owner[at], start - bounds[owner[at]] - owner[at], end + lag - start, lag))
        low = size + 1
    return np.array(sorted(found), np.int64).reshape(-1, 4)


@F.arrow_udf(FOUND)
def _searched(texts: pa.Array) -> pa.Array:
    words, bounds = word_column(texts)
    text, start, length, period = find_runs(words.dictionary_encode().indices.to_numpy(), bounds).T
    repeated = np.zeros(len(words) + 1, np.int64)
    np.add.at(repeated, bounds[text] + start + period, 1)
    np.add.at(repeated, bounds[text] + start + length, -1)
    runs = pa.StructArray.from_arrays([pa.array(x) for x in (start, length, period)], ["start", "length", "period"])
    listed = pa.ListArray.from_arrays(np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32), runs)
    collapsed = joined_words(words, np.cumsum(repeated[:-1]) == 0, bounds).cast(pa.string())
    return pa.StructArray.from_arrays([listed, collapsed], ["runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed``.

    Words are separated by ASCII white space and numbered from 0. A run is a stretch of at
    least six words and four periods that can't be extended; its ``period`` is the smallest
    one it has. Runs are sorted by ``start``, then by ``period``. ``collapsed`` holds the
    words that no run repeats, those after its first period left out, joined by one space.
    Null, empty and blank texts have no runs and collapse to an empty text. Each row stands
    for itself, whatever its ``doc_id``. Input columns of these names are replaced.
    """
    prepare_batches(docs.sparkSession)
    # The struct is unpacked from a row of its own, so that a text is searched once.
    rest = [c for c in docs.columns if c not in ("runs", "collapsed")]
    return docs.select(*rest, F.inline(F.array(_searched("text"))))
