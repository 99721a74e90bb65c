"""Token ids as flat binary files that training jobs map into memory.

A folder holds, for each partition of the corpus in ascending ``doc_id`` order:

* ``*.tokens``: the ids of all its documents end to end, as little-endian unsigned
  integers of 16 bits, or of 32 where the vocabulary is larger;
* ``*.offsets``: 64-bit places in that file where documents start, and the last one's end;
* ``*.documents``: the 64-bit document ids.

``parts.json`` lists the partitions that count with their bases, the numbers of ids
before them. Only prefix sums over partitions are formed on Spark's driver.
"""

from __future__ import annotations

import functools
import json
import os
import re
import string
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aircal.llm.words import prepare_batches

NO_ID = np.iinfo(np.int64).min  # stands for a null document id in the files
_REMEMBERED = 400_000
_ROWS = 1000
_MARK = "\0"
_STOPS = ",.;:!?"
_AT_ONCE = 100


def mounted(folder: str) -> str:
    """``folder`` as a path that every machine has mounted; files are mapped into memory."""
    if "://" in folder.removeprefix("file://"):
        raise ValueError(f"token files need a mounted folder, not {folder}")
    return re.sub(r"^file:(//)?(?=/)", "", folder)


class WordEncoder:
    """Encodes words between spaces by themselves, each once.

    No token spans a space or a line break, so the ids are those of the whole text. Where
    the tokenizer ignores case, and parts letters from a following stop anyway, the same is
    done before words are told apart, which leaves far fewer of them.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[str, bytes] = {}
        small = string.ascii_lowercase
        alike = lambda a, b: self.ids(a) == self.ids(b)
        self.ignores_case = all(alike(join(small.upper()), join(small)) for join in ("".join, " ".join))
        mixed = re.compile(f"[A-Za-z][{_STOPS}]|[{_STOPS}][A-Za-z]")
        self.parts_stops = not any(map(mixed.search, self.tokenizer.get_vocab())) and all(alike(stop.join(small), f" {stop} ".join(small)) for stop in _STOPS)

    def ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def learn(self, words: list[str]) -> None:
        """Encode words many at a time, with a mark between them that is a token by itself."""
        plain = [w for w in words if _MARK not in w]
        lines = [plain[i : i + _AT_ONCE] for i in range(0, len(plain), _AT_ONCE)] + [[w] for w in words if _MARK in w]
        mark = self.ids(_MARK)
        if len(mark) != 1:
            lines = [[w] for w in words]
        joined = [f" {_MARK} ".join(line) for line in lines]
        for line, found in zip(lines, self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)):
            ids = np.array(found.ids, self.dtype)
            cuts = np.flatnonzero(ids == mark[0]) if len(line) > 1 else ids[:0]
            raw, size = ids.tobytes(), ids.itemsize
            starts, ends = [0, *((cuts + 1) * size).tolist()], [*(cuts * size).tolist(), len(raw)]
            self.known.update(zip(line, (raw[i:j] for i, j in zip(starts, ends))))

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, each closed by ``end``, and where each text's ids end.

        A batch is split in Arrow; Python meets each distinct word of it once.
        """
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        spaced = pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), ""), "\n", " ")
        if self.ignores_case:
            spaced = pc.ascii_lower(spaced)
        if self.parts_stops:
            spaced = pc.replace_substring_regex(spaced, rf"(\pL)([{_STOPS}])", r"\1 \2")
        split = pc.split_pattern(spaced, " ")
        words = split.flatten().dictionary_encode()
        names = words.dictionary.to_numpy(zero_copy_only=False)
        self.learn([w for w in names if w not in self.known])
        coded = [self.known[w] for w in names]
        sizes = np.array([len(c) for c in coded], np.int64) // self.dtype.itemsize
        starts, which = np.cumsum(sizes) - sizes, words.indices.to_numpy()
        ends = np.cumsum(sizes[which])
        gather = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[which] - ends + sizes[which], sizes[which])
        text_ends = np.concatenate([[0], ends])[np.cumsum(pc.list_value_length(split).to_numpy())]
        ids = np.insert(np.frombuffer(b"".join(coded), self.dtype)[gather], text_ends, end)
        return ids, text_ends + np.arange(1, len(texts) + 1)


@functools.lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return WordEncoder(definition)


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end: int) -> str:
    """Encode whole texts, each followed by the id ``end``, into files below ``folder``.

    ``tokenizer`` is the path of a tokenizer definition. Null and empty texts have the end
    id alone. Rows without ``doc_id`` come first; rows of one ``doc_id`` lie together.
    Returns the new folder. A lost task writes new files when it runs again, and those that
    ``parts.json`` doesn't list don't count.
    """
    spark = docs.sparkSession
    prepare_batches(spark)
    target = os.path.join(mounted(folder), f"tokens-{uuid.uuid4().hex}")
    os.makedirs(target)
    with open(tokenizer, encoding="utf-8") as f:
        shared = spark.sparkContext.broadcast(f.read())  # bounded by the vocabulary

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, name, documents, tokens = _encoder(shared.value), uuid.uuid4().hex, 0, 0
        first = None
        path = os.path.join(target, name)
        with open(f"{path}.tokens", "wb") as ids, open(f"{path}.offsets", "wb") as offsets, open(f"{path}.documents", "wb") as keys:
            np.zeros(1, "<i8").tofile(offsets)
            for batch in batches:
                if not batch.num_rows:
                    continue
                found, ends = encoder.encode(batch["text"], end)
                ends = tokens + ends
                doc_ids = batch["doc_id"].fill_null(NO_ID).to_numpy().astype("<i8")
                found.tofile(ids)
                ends.astype("<i8").tofile(offsets)
                doc_ids.tofile(keys)
                first = int(doc_ids[0]) if first is None else first
                documents, tokens = documents + batch.num_rows, int(ends[-1])
        if documents:
            yield pa.RecordBatch.from_pylist([{"first": first, "part": name, "documents": documents, "tokens": tokens, "dtype": encoder.dtype.str}])

    parts = (
        docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
        .mapInArrow(write, "first bigint, part string, documents bigint, tokens bigint, dtype string")
        .toArrow()
        .sort_by("first")
        .to_pylist()
    )
    base = 0
    for part in parts:
        part["base"], base = base, base + part["tokens"]
    with open(os.path.join(target, "parts.json"), "w", encoding="utf-8") as f:
        json.dump(parts, f)
    return target


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of a folder: ``doc_id``, ``start`` and ``token_ids``.

    ``start`` counts the ids of all documents before it; ``token_ids`` are little-endian
    unsigned 32-bit integers, whatever the files hold.
    """
    prepare_batches(spark)
    folder = mounted(folder)
    with open(os.path.join(folder, "parts.json"), encoding="utf-8") as f:
        parts = json.load(f)
    schema = "doc_id bigint, start bigint, token_ids binary"
    if not parts:
        return spark.createDataFrame([], schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in batch.to_pylist()):
            path = os.path.join(folder, part["part"])
            ids = np.memmap(f"{path}.tokens", part["dtype"], "r")
            offsets = np.memmap(f"{path}.offsets", "<i8", "r")
            keys = np.memmap(f"{path}.documents", "<i8", "r")
            for a in range(0, len(keys), _ROWS):
                b = min(a + _ROWS, len(keys))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.array(keys[a:b]), mask=np.array(keys[a:b] == NO_ID)),
                        pa.array(offsets[a:b] + part["base"]),
                        pa.array([ids[i:j].astype("<u4").tobytes() for i, j in zip(offsets[a:b], offsets[a + 1 : b + 1])], pa.binary()),
                    ],
                    ["doc_id", "start", "token_ids"],
                )

    listed = spark.createDataFrame([(p["part"], p["base"], p["dtype"]) for p in parts], "part string, base bigint, dtype string")
    return listed.repartition(len(parts), "part").mapInArrow(read, schema)
