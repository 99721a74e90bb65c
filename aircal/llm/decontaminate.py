"""Benchmark decontamination with one Aho-Corasick automaton over test questions and answers.

Texts are compared as lower-case words. Each word of the benchmark is one symbol of the
automaton, which scans a document once. Its keys are blocks of seven words, laid out so
that any thirteen words in a row of an item hold one; a find is then extended both ways
as far as document and item agree. Finds are mapped to offsets in the original text.
"""

from __future__ import annotations

import functools
import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aircal.llm.words import prepare_batches, staged

WINDOW = 13
_KEY = (WINDOW + 1) // 2
# Benchmark text per automaton; more of it is searched for in several passes.
BLOCK_BYTES = 4 << 20

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_NORMAL = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)
_UNKNOWN = "\0"

HIT = T.StructType([T.StructField(n, T.LongType()) for n in ("first_word", "end_word", "start", "end")] + [T.StructField("item_id", T.StringType())])
SCANNED = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("hits", T.ArrayType(HIT))])


def normal_words(text: str | None) -> list[bytes]:
    """Lower-case runs of letters and digits; all characters beyond ASCII count as letters."""
    return (text or "").encode().translate(_NORMAL).split()


class Matcher:
    """The automaton of some benchmark items, given as pairs of id and text."""

    def __init__(self, items: list[tuple[str, str]]):
        self.symbols: dict[bytes, str] = {}
        self.items: list[tuple[str, str]] = []
        keys: dict[str, list[tuple[int, int]]] = {}
        for item_id, text in items:
            coded = "".join(self.symbols.setdefault(w, self._symbol(len(self.symbols) + 1)) for w in normal_words(text))
            if coded:
                size = _KEY if len(coded) >= WINDOW else len(coded)
                for at in range(0, len(coded) - size + 1, size):
                    keys.setdefault(coded[at : at + size], []).append((len(self.items), at))
                self.items.append((item_id, coded))
        self.automaton = ahocorasick.Automaton()
        for key, places in keys.items():
            self.automaton.add_word(key, (len(key), places))
        self.automaton.make_automaton()

    @staticmethod
    def _symbol(n: int) -> str:
        return chr(n if n < 0xD800 else n + 0x800)

    def find(self, words: list[bytes]) -> list[tuple[int, int, str]]:
        """Longest common runs of at least a window: first word, end word and item id."""
        if not self.items:
            return []
        get = self.symbols.get
        coded = "".join([get(w, _UNKNOWN) for w in words])
        hits, done = [], {}
        for last, (size, places) in self.automaton.iter(coded):
            start = last - size + 1
            for item, at in places:
                if done.get((item, start - at), -1) > start:
                    continue
                item_id, wanted = self.items[item]
                a, b, i, j = start, last + 1, at, at + size
                while a and i and coded[a - 1] == wanted[i - 1]:
                    a, i = a - 1, i - 1
                while b < len(coded) and j < len(wanted) and coded[b] == wanted[j]:
                    b, j = b + 1, j + 1
                done[item, start - at] = b
                if b - a >= min(WINDOW, len(wanted)):
                    hits.append((a, b, item_id))
        return hits


@functools.lru_cache(maxsize=1)
def _matcher(items: tuple) -> Matcher:
    return Matcher(list(items))


def _scan(docs: DataFrame, items: list[tuple[str, str]]) -> Column:
    shared = docs.sparkSession.sparkContext.broadcast(tuple(items))

    @F.arrow_udf(SCANNED)
    def scanned(texts: pa.Array) -> pa.Array:
        matcher, rows = _matcher(shared.value), []
        for text in texts.to_pylist():
            words = normal_words(text)
            hits = []
            if found := matcher.find(words):
                spans = [m.span() for m in _WORD.finditer(text)]
                hits = [{"first_word": a, "end_word": b, "start": spans[a][0], "end": spans[b - 1][1], "item_id": i} for a, b, i in found]
            rows.append({"n_words": len(words), "hits": hits})
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("hits", pa.list_(pa.struct([(f.name, pa.string() if f.name == "item_id" else pa.int64()) for f in HIT])))]))

    return scanned("text")


def match_benchmark(docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with ``n_words``, ``hits``, ``n_hit``, ``items`` and ``contaminated``.

    A hit is a run of at least thirteen words in a row that an item has too, or a whole
    item of fewer words: its words, its code points in the text (ends exclusive) and its
    item. ``n_hit`` counts the words inside any hit, ``items`` lists the distinct item ids
    as sorted text. A text is contaminated if hits cover a twentieth of its words or more.
    Null and empty texts have no words, null and empty items match nothing. Input columns
    of these names are replaced.
    """
    spark = docs.sparkSession
    prepare_batches(spark)
    named = ["n_words", "hits", "n_hit", "items", "contaminated"]
    docs = docs.drop(*named)
    items = benchmark.where("text is not null and item_id is not null").select(F.col("item_id").cast("string").alias("item_id"), "text").distinct()
    blocks = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes)
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(1, blocks)))

    def block(k: int) -> list[tuple[str, str]]:
        return [(r.item_id, r.text) for r in items.where(part == k).collect()]

    if blocks <= 1:
        found = docs.withColumn("scan", _scan(docs, block(0))).withColumns({"n_words": F.col("scan.n_words"), "hits": F.col("scan.hits")}).drop("scan")
    else:
        keyed = docs.withColumn("text_key", F.xxhash64("text"))
        passes = [
            staged(keyed.select("text_key", _scan(docs, block(k)).alias("scan")).where("size(scan.hits) > 0").select("text_key", F.explode("scan.hits").alias("hit")).distinct(), "hits")
            for k in range(blocks)
        ]
        hits = functools.reduce(DataFrame.union, passes).groupBy("text_key").agg(F.collect_list("hit").alias("hits"))
        found = (
            keyed.withColumn("n_words", _scan(docs, []).getField("n_words"))
            .join(hits, "text_key", "left")
            .withColumn("hits", F.coalesce("hits", F.array().cast(T.ArrayType(HIT))))
            .drop("text_key")
        )
    covered = F.aggregate(
        F.array_sort("hits"),
        F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("reach")),
        lambda sofar, hit: F.struct(
            (sofar.n + F.greatest(F.lit(0), hit.end_word - F.greatest(hit.first_word, sofar.reach))).alias("n"),
            F.greatest(sofar.reach, hit.end_word).alias("reach"),
        ),
        lambda sofar: sofar.n,
    )
    return (
        found.withColumn("n_hit", covered)
        .withColumn("items", F.array_sort(F.array_distinct(F.col("hits.item_id"))))
        .withColumn("contaminated", F.expr("n_hit > 0 and 20 * n_hit >= n_words"))
    )
