"""Near-duplicate documents by ProbMinHash signatures, banding and exact verification.

Each text is a weighted set of five-word shingles. A shingle of weight ``w``
sends out arrivals of a Poisson process of rate ``w``; each arrival falls on one
of the signature's places, and the earliest arrival of a place names its
shingle. Two signatures agree on a place with the probability Jaccard similarity
of the weighted sets. A shingle stops once its next arrival is later than every
place's earliest one, so a long text costs little more than one arrival per
shingle.

Signatures that agree on a whole band meet in one bucket. A first search takes a few
best links per text, verifies them on the full shingle sets and joins most near copies
to classes. A second search compares the full shingle sets of all texts of a bucket
that are still in different classes, so no link depends on estimates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aircal.llm.words import hashed_words, mix, prepare_batches, staged

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 21
BAND_ROWS = 6
# The first search leaves out links whose signatures agree on fewer places than this
# share: over four standard errors below the similarity asked for.
LEAST_AGREEMENT = 0.65
BLOCK = 512

_PLACES = 128
_HASH_BITS = np.uint64(44)
_ORDER = mix(np.arange(101, 101 + SHINGLE_WORDS, dtype=np.uint64)) | np.uint64(1)


def weighted_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, 44-bit hash and count of each distinct shingle of each text.

    A text of fewer words than a shingle has one shingle of all its words.
    """
    words, bounds = hashed_words(texts)
    lengths = np.diff(bounds)
    text = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(words))
    left = bounds[1:][text] - place
    padded = np.concatenate([words, np.zeros(SHINGLE_WORDS, np.uint64)])
    hashes = np.zeros(len(words), np.uint64)
    for k in range(SHINGLE_WORDS):
        hashes += np.where(left > k, padded[k : k + len(words)] * _ORDER[k], np.uint64(0))
    whole = (left >= SHINGLE_WORDS) | (place == bounds[:-1][text])
    keys = text[whole].astype(np.uint64) << _HASH_BITS | mix(hashes[whole]) >> (np.uint64(64) - _HASH_BITS)
    keys, counts = np.unique(keys, return_counts=True)
    return (keys >> _HASH_BITS).astype(np.int64), keys & ((np.uint64(1) << _HASH_BITS) - np.uint64(1)), counts


def signatures(text: np.ndarray, shingle: np.ndarray, weight: np.ndarray, texts: int) -> np.ndarray:
    """For each text the 32-bit names of the shingles that reach its places first."""
    first = np.full((texts, _PLACES), np.iinfo(np.uint64).max, np.uint64)
    flat = first.reshape(-1)
    name = mix(shingle) & np.uint64(0xFFFFFFFF)
    state = mix(shingle + np.uint64(0x632BE59BD9B4E019))
    time = np.zeros(len(text))
    latest = np.full(texts, np.inf)
    while len(text):
        state = mix(state + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(((state >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / weight
        alive = time < latest[text]
        text, name, state, time, weight = text[alive], name[alive], state[alive], time[alive], weight[alive]
        arrival = time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32) | name
        np.minimum.at(flat, text * _PLACES + (state & np.uint64(_PLACES - 1)).astype(np.int64), arrival)
        active = np.unique(text)
        slowest = first[active].max(axis=1)
        seen = (slowest >> np.uint64(32)).astype(np.uint32).view(np.float32).astype(float)
        latest[active] = np.where(slowest == np.iinfo(np.uint64).max, np.inf, seen)
    return (first & np.uint64(0xFFFFFFFF)).astype(np.uint32)


SIGNED = T.StructType([T.StructField("bands", T.ArrayType(T.LongType())), T.StructField("signature", T.BinaryType())])


@F.arrow_udf(SIGNED)
def sign(texts: pa.Array) -> pa.Array:
    """Band keys and one byte per signature place; null for a text without words."""
    text, shingle, count = weighted_shingles(texts)
    names = signatures(text, shingle, 1 + np.log(count), len(texts))[:, : BANDS * BAND_ROWS]
    order = mix(np.arange(1, BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)
    rows = names.reshape(-1, BANDS, BAND_ROWS).astype(np.uint64)
    keys = mix((rows * order).sum(axis=2, dtype=np.uint64) + mix(np.arange(BANDS, dtype=np.uint64)))
    bands = pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32) * BANDS, keys.astype(np.int64).reshape(-1))
    places = pa.array([row.tobytes() for row in names.astype(np.uint8)], pa.binary())
    blank = np.ones(len(texts), bool)
    blank[text] = False
    return pa.StructArray.from_arrays([bands, places], ["bands", "signature"], mask=pa.array(blank))


@F.arrow_udf(T.BinaryType())
def shingle_set(texts: pa.Array) -> pa.Array:
    """Sorted 32-bit hashes of a text's distinct shingles."""
    text, shingle, _ = weighted_shingles(texts)
    cuts = np.searchsorted(text, np.arange(len(texts) + 1))
    short = (shingle >> np.uint64(12)).astype(np.uint32)
    return pa.array([short[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())


@F.arrow_udf(T.DoubleType())
def jaccard(left: pa.Array, right: pa.Array) -> pa.Array:
    """Share of common shingles among all shingles of two texts."""
    out = []
    for a, b in zip(left, right):
        a, b = np.frombuffer(a.as_buffer(), np.uint32), np.frombuffer(b.as_buffer(), np.uint32)
        both = np.sort(np.concatenate([a, b]))
        common = int((both[1:] == both[:-1]).sum())
        out.append(common / max(1, len(both) - common))
    return pa.array(out, pa.float64())


def best_links(places: np.ndarray) -> list[tuple[int, int]]:
    """Two edge-disjoint spanning forests of the strongest agreements in a block.

    They hold at most two links per text; the second forest stands in where the exact
    check rejects a link. What both miss is left to ``links_between_classes``.
    """
    agreement = np.stack([(places == row).mean(axis=1) for row in places])
    np.fill_diagonal(agreement, 0)
    links = []
    for _ in range(2):
        nearest, inside = np.zeros(len(places), np.int64), np.zeros(len(places), bool)
        strength = agreement[0].copy()
        inside[0] = True
        for _ in range(len(places) - 1):
            k = int(np.argmax(np.where(inside, -1, strength)))
            if strength[k] >= LEAST_AGREEMENT:
                links.append((int(nearest[k]), k))
            inside[k] = True
            closer = agreement[k] > strength
            nearest[closer], strength = k, np.maximum(strength, agreement[k])
        for a, b in links:
            agreement[a, b] = agreement[b, a] = 0
    return links


def block_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each run of equal bucket and block; rows come sorted by both."""

    def found(table: pa.Table) -> pa.RecordBatch:
        text = table["text_key"].to_numpy()
        cuts = edges(table)
        pairs = [np.zeros((0, 2), np.int64)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if b - a > 1:
                places = np.stack([np.frombuffer(x.as_buffer(), np.uint8) for x in table["signature"][a:b]])
                if links := best_links(places):
                    pairs.append(np.sort(text[a:b][np.array(links)], axis=1))
        pairs = np.unique(np.concatenate(pairs), axis=0)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    def edges(table: pa.Table) -> np.ndarray:
        bucket, block = table["bucket"].to_numpy(), table["block"].to_numpy()
        new = np.flatnonzero((bucket[1:] != bucket[:-1]) | (block[1:] != block[:-1])) + 1
        return np.concatenate([[0], new, [table.num_rows]])

    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest is not None else table
        last = int(edges(table)[-2])
        if last:
            yield found(table[:last])
        rest = table[last:]
    if rest is not None:
        yield found(rest)


def link_candidates(signed: DataFrame) -> DataFrame:
    """Pairs ``a < b`` of text keys whose signatures share a band and largely agree.

    A bucket of over ``BLOCK`` texts is dealt into blocks by a hash that differs from
    band to band, so that texts of a large group meet others in each band. Links between
    blocks are left to ``links_between_classes``.
    """
    members = signed.select("text_key", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    block = F.pmod(F.xxhash64("text_key", "bucket"), F.ceil(F.col("members") / BLOCK))
    return (
        members.join(shared, "bucket")
        .select("text_key", "bucket", block.alias("block"))
        .join(signed.select("text_key", "signature"), "text_key")
        .repartition("bucket", "block")
        .sortWithinPartitions("bucket", "block")
        .mapInArrow(block_links, "a bigint, b bigint")
        .distinct()
    )


def shingle_sets(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The shingle set of each text whose key is among ``keys``.

    The keys are staged so that Spark knows their size: few keys are sent to the texts
    instead of shuffling all texts.
    """
    sets = (
        docs.select("text_key", "text")
        .join(staged(keys, "keys"), "text_key", "left_semi")
        .groupBy("text_key")
        .agg(F.first("text").alias("text"))
        .select("text_key", shingle_set("text").alias("shingles"))
    )
    return staged(sets, "shingles")


def verified_links(docs: DataFrame, links: DataFrame, similarity: float) -> DataFrame:
    """The links whose texts reach ``similarity`` on their full shingle sets."""
    sets = shingle_sets(docs, links.select(F.explode(F.array("a", "b")).alias("text_key")).distinct())
    return (
        links.join(sets.toDF("a", "left"), "a")
        .join(sets.toDF("b", "right"), "b")
        .where(jaccard("left", "right") >= similarity)
        .select("a", "b")
    )


def joining_links(sets: list[np.ndarray], root: np.ndarray, asks: np.ndarray, similarity: float) -> list[tuple[int, int]]:
    """Links that join all classes ``root`` between which a text that ``asks`` has a similar one."""
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    names, shingles = np.unique(np.concatenate(sets), return_inverse=True)
    label = np.unique(root, return_inverse=True)[1]
    links = []
    for i in np.flatnonzero(asks):
        held = np.zeros(len(names), np.int32)
        held[shingles[starts[i] : starts[i] + sizes[i]]] = 1
        common = np.add.reduceat(held[shingles], starts)
        near = common / (sizes + sizes[i] - common) >= similarity
        while len(other := np.flatnonzero(near & (label != label[i]))):
            links.append((int(i), int(other[0])))
            label[label == label[other[0]]] = label[i]
    return links


def links_between_classes(docs: DataFrame, signed: DataFrame, classes: DataFrame, similarity: float) -> DataFrame:
    """Links ``a, b`` that join the classes of texts which share a bucket and are similar enough.

    Of buckets with the same texts one is compared; those with one class need no comparison.
    In the others, texts outside the largest class meet all texts of the bucket. They are
    dealt into blocks, and each pair of blocks is a group of its own: blocks 0, 1, ... hold
    the texts that ask, blocks -1, -2, ... those of the largest class.
    """
    members = signed.join(classes, "text_key", "left").select("text_key", F.coalesce("root", "text_key").alias("root"), F.explode("bands").alias("bucket"))
    mixed = members.groupBy("bucket").agg(F.count("*").alias("members"), F.bit_xor("text_key").alias("texts"), F.min("root").alias("low"), F.max("root").alias("high"))
    mixed = mixed.where("low < high").groupBy("members", "texts").agg(F.min("bucket").alias("bucket"))
    members = staged(members.join(mixed.select("bucket"), "bucket"), "members")
    sizes = members.groupBy("bucket", "root").agg(F.count("*").alias("n"))
    sizes = sizes.groupBy("bucket").agg(F.max(F.struct("n", "root")).alias("largest"), F.sum("n").alias("n"))
    sizes = sizes.select("bucket", F.col("largest.root").alias("largest"), F.ceil(F.col("largest.n") / BLOCK).alias("settled"), F.ceil((F.col("n") - F.col("largest.n")) / BLOCK).alias("asking"))

    asks, dealt = F.col("root") != F.col("largest"), F.xxhash64("text_key", "bucket")
    block = F.when(asks, F.pmod(dealt, "asking")).otherwise(-1 - F.pmod(dealt, "settled"))
    # A text that asks meets the other asking blocks and all of the largest class.
    others = F.when(asks, F.sequence(-F.col("settled"), F.col("asking") - 1)).otherwise(F.sequence(F.lit(0).cast("bigint"), F.col("asking") - 1))
    dealt_out = (
        members.join(sizes, "bucket")
        .select("text_key", "root", "bucket", asks.alias("asks"), block.alias("block"), F.explode(others).alias("other"))
        .where("block != other")
        .select("text_key", "root", "bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), F.expr("asks and block > other").alias("asks"))
    )

    def compared(table: pa.Table) -> pa.Table:
        sets = [np.frombuffer(x.as_buffer(), np.uint32) for x in table["shingles"]]
        links = joining_links(sets, table["root"].to_numpy(), table["asks"].to_numpy(), similarity)
        keys = table["text_key"].to_numpy()[np.array(links, np.int64).reshape(-1, 2)]
        return pa.table({"a": keys[:, 0], "b": keys[:, 1]})

    return dealt_out.join(shingle_sets(docs, members.select("text_key").distinct()), "text_key").groupBy("bucket", "low", "high").applyInArrow(compared, "a bigint, b bigint")


def components(links: DataFrame) -> DataFrame:
    """Each linked key with the smallest key that links lead to, by alternating stars.

    Every pass hangs the larger neighbours of a key, then the smaller ones, on its
    smallest neighbour, until nothing moves. Only tables of links are held.
    """

    def hang(pairs: DataFrame) -> DataFrame:
        least = pairs.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        return pairs.join(least, "a")

    def checksum(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links, before = staged(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "links"), None
    while (now := checksum(links)) != before:
        before = now
        both = links.union(links.select("b", "a"))
        large = hang(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = hang(large)
        small = small.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b")).union(small.select("a", "low"))
        links = staged(small.distinct(), "links")
    return links.toDF("text_key", "root")


def _classed(docs: DataFrame, similarity: float) -> DataFrame:
    """``docs`` with ``class_id``, ``class_size`` and ``root``, the class's own key."""
    prepare_batches(docs.sparkSession)
    keyed = docs.drop("class_id", "class_size").withColumn("text_key", F.xxhash64("text"))
    signed = keyed.select("text_key", sign("text").alias("s")).where("s is not null").select("text_key", "s.*")
    signed = signed.groupBy("text_key").agg(F.first("bands").alias("bands"), F.first("signature").alias("signature"))
    signed = staged(signed, "signatures")
    links = staged(link_candidates(signed), "candidates")
    classes = components(verified_links(keyed, links, similarity))
    joined = links_between_classes(keyed, signed, classes, similarity)
    texts = (
        keyed.where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
        .groupBy("text_key")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
        .join(components(classes.toDF("a", "b").union(joined)), "text_key", "left")
        .withColumn("root", F.coalesce("root", "text_key"))
    )
    classes = texts.groupBy("root").agg(F.min("first_id").alias("class_id"), F.sum("copies").alias("class_size"))
    members = texts.select("text_key", "root").join(classes, "root")
    return (
        keyed.join(members, "text_key", "left")
        .withColumn("class_id", F.when(F.col("class_size").isNull(), F.col("doc_id")).otherwise(F.col("class_id")))
        .withColumn("class_size", F.coalesce("class_size", F.lit(1)))
        .drop("text_key")
    )


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with ``class_id``, the smallest ``doc_id`` of its near-duplicate class.

    Two texts are linked if they share at least ``similarity`` of their five-word
    shingles; classes are what links connect. ``class_size`` counts the rows. Equal
    texts, rows repeated as a whole included, are one class. Null, empty and blank
    texts match nothing: each such row has its own ``doc_id`` and size 1. A class has
    a null id only if all its rows have. Columns ``class_id`` and ``class_size`` of
    the input are replaced.
    """
    return _classed(docs, similarity).drop("root")


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One document of each near-duplicate class: the one with the smallest ``doc_id``.

    Rows without words all stay; of several rows with that ``doc_id``, one stays.
    Columns are those of ``docs``.
    """
    classed = _classed(docs, similarity)
    single = classed.where("class_size = 1")
    first = classed.where("class_size > 1 and class_id <=> doc_id").dropDuplicates(["root"])
    return single.union(first).select(docs.columns)
