"""Byte-level BPE encoding and decoding with a segment tree over byte positions.

Leaf ``i`` of the tree holds the rank of the pair that starts at byte ``i``, with the
position as the lesser digits, so that the root is the leftmost pair of the least rank.
A merge changes three leaves, that of the pair itself and those of its live
neighbours, and the nodes above them. Short pieces are merged side by side in NumPy, a
tree for each; a long piece has a tree of its own in plain lists.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aircal.llm.words import prepare_batches

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LONG = 128
_REMEMBERED = 400_000
_NONE = np.int64(1) << 50


def read_ranks(path: str) -> list[bytes]:
    """Tokens by rank, from a file with a base64 token and its rank in each line."""
    with open(path, "rb") as lines:
        pairs = sorted((int(rank), base64.b64decode(token)) for token, rank in (x.split() for x in lines if x.strip()))
    if [rank for rank, _ in pairs] != list(range(len(pairs))):
        raise ValueError("the ranks of a vocabulary must run from 0 without gaps")
    return [token for _, token in pairs]


class Encoder:
    def __init__(self, tokens: Sequence[bytes], pattern: str = PATTERN):
        self.split = regex.compile(pattern).findall
        self.size = len(tokens)
        rank = {token: k for k, token in enumerate(tokens)}
        self.bytes = np.array([rank[bytes([b])] for b in range(256)], np.int64)
        pairs = {
            rank[t[:i]] * self.size + rank[t[i:]]: k
            for k, t in enumerate(tokens)
            for i in range(1, len(t))
            if t[:i] in rank and t[i:] in rank
        }
        self.pairs = pairs
        self.keys = np.array(sorted(pairs) + [np.iinfo(np.int64).max], np.int64)
        self.merged = np.array([pairs[k] for k in self.keys[:-1].tolist()] + [0], np.int64)
        self.known: dict[str, bytes] = {}

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of tokens; a side of -1 is the end of the piece."""
        key = left * self.size + right
        at = np.searchsorted(self.keys, key)
        return np.where((self.keys[at] == key) & (left >= 0) & (right >= 0), self.merged[at], _NONE)

    def merge_short(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Ids of pieces of at most ``width`` bytes, a power of two."""
        n = len(pieces)
        lengths = np.fromiter(map(len, pieces), np.int64, n)
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(n, width)
        place = np.arange(width)
        token = np.full((n, width + 2), -1, np.int64)  # places 0 and width + 1 are the ends
        token[:, 1:-1] = np.where(place < lengths[:, None], self.bytes[raw], -1)
        tree = np.full((n, 2 * width), _NONE)
        rank = self.ranks(token[:, 1:-1], token[:, 2:])
        tree[:, width:] = np.where(rank < _NONE, rank * width + place, _NONE)
        for level in range(width.bit_length() - 2, -1, -1):
            a = 1 << level
            tree[:, a : 2 * a] = np.minimum(tree[:, 2 * a : 4 * a : 2], tree[:, 2 * a + 1 : 4 * a : 2])
        before = np.tile(np.arange(width + 2) - 1, (n, 1)).reshape(-1)
        after = np.tile(np.minimum(np.arange(width + 2) + 1, width + 1), (n, 1)).reshape(-1)
        token, tree = token.reshape(-1), tree.reshape(-1)
        piece = np.arange(n)
        while True:
            best = tree[piece * 2 * width + 1]
            live = best < _NONE
            piece, best = piece[live], best[live]
            if not len(piece):
                break
            row, root = piece * (width + 2), piece * 2 * width
            here = best % width + 1
            gone = after[row + here]
            then, back = after[row + gone], before[row + here]
            token[row + here], token[row + gone] = best // width, -1
            after[row + here], before[row + then] = then, here
            tree[root + width + gone - 1] = _NONE
            merged = token[row + here]
            for left, right, at in ((merged, token[row + then], here), (token[row + back], merged, back)):
                rank = self.ranks(left, right)
                real = at > 0
                tree[(root + width + at - 1)[real]] = np.where(rank < _NONE, rank * width + at - 1, _NONE)[real]
            node = np.concatenate([gone, here, np.maximum(back, 1)]) - 1 + width
            roots = np.tile(root, 3)
            while node[0] > 1:
                node = node >> 1
                tree[roots + node] = np.minimum(tree[roots + 2 * node], tree[roots + 2 * node + 1])
        token = token.reshape(n, width + 2)
        ids, ends = token[token >= 0].astype("<u4").tobytes(), 4 * np.cumsum((token >= 0).sum(axis=1))
        return [ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def merge_long(self, piece: bytes) -> bytes:
        n, none, size, pairs = len(piece), int(_NONE), self.size, self.pairs
        width = 1 << (n - 1).bit_length()
        token = self.bytes[np.frombuffer(piece, np.uint8)].tolist()
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        tree = [none] * (2 * width)

        def leaf(i: int) -> None:
            j = after[i]
            rank = pairs.get(token[i] * size + token[j]) if j < n else None
            tree[width + i] = none if rank is None else rank * width + i

        def lift(i: int) -> None:
            node = (width + i) >> 1
            while node:
                a, b = tree[2 * node], tree[2 * node + 1]
                tree[node] = a if a < b else b
                node >>= 1

        for i in range(n):
            leaf(i)
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] < none:
            rank, i = divmod(tree[1], width)
            gone = after[i]
            token[i], token[gone], after[i] = rank, -1, after[gone]
            if after[i] < n:
                before[after[i]] = i
            tree[width + gone] = none
            leaf(i)
            lift(gone)
            lift(i)
            if before[i] >= 0:
                leaf(before[i])
                lift(before[i])
        return np.array([t for t in token if t >= 0], "<u4").tobytes()

    def learn(self, pieces: set[str]) -> None:
        """Encode pieces that aren't remembered yet."""
        by_width: dict[int, list[str]] = {}
        for piece in pieces:
            by_width.setdefault(max(2, 1 << (len(piece.encode()) - 1).bit_length()), []).append(piece)
        for width, group in by_width.items():
            coded = [p.encode() for p in group]
            for i in range(0, len(group), 1 << 15):
                part = coded[i : i + (1 << 15)]
                self.known.update(zip(group[i : i + (1 << 15)], map(self.merge_long, part) if width > _LONG else self.merge_short(part, width)))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        todo = [self.split(text or "") for text in texts]
        self.learn({p for pieces in todo for p in pieces if p not in self.known})
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in todo]


@functools.lru_cache(maxsize=1)
def _encoder(tokens: tuple[bytes, ...], pattern: str) -> Encoder:
    """One encoder for all tasks of a Python worker, with the pieces it remembers."""
    return Encoder(tokens, pattern)


def encode_texts(docs: DataFrame, tokens: list[bytes], pattern: str = PATTERN) -> DataFrame:
    """``docs`` with ``token_ids``, the ids of the whole text as little-endian 32-bit integers.

    Each match of ``pattern`` is encoded by itself; special tokens are ordinary text.
    Null and empty texts have no ids. An input column ``token_ids`` is replaced.
    """
    prepare_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast((tuple(tokens), pattern))  # bounded by the vocabulary

    @F.arrow_udf(T.BinaryType())
    def encoded(texts: pa.Array) -> pa.Array:
        return pa.array(_encoder(*shared.value).encode(texts.to_pylist()), pa.binary())

    return docs.withColumn("token_ids", encoded("text"))


def decode_ids(rows: DataFrame, tokens: list[bytes]) -> DataFrame:
    """``rows`` with ``decoded``, the bytes that ``token_ids`` stand for; null stands for none."""
    prepare_batches(rows.sparkSession)
    shared = rows.sparkSession.sparkContext.broadcast(tokens)  # bounded by the vocabulary

    @F.arrow_udf(T.BinaryType())
    def decoded(ids: pa.Array) -> pa.Array:
        token = shared.value.__getitem__
        return pa.array([b"".join(map(token, np.frombuffer(x or b"", "<u4").tolist())) for x in ids.to_pylist()], pa.binary())

    return rows.withColumn("decoded", decoded("token_ids"))
