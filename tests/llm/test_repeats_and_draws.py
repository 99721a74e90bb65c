"""Repeated passages, periodic runs and the target draw against plain computations."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from aircal.llm import importance, periodic_runs, repeated_passages

ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "solo"), (4, "solo"), (5, "x " * 30_000), (6, "日本語 🙂 ß" * 3)]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_runs(w):
    """Every run as start, length and period, by trying all periods."""
    found = []
    for q in range(1, len(w) // 4 + 1):
        i = 0
        while i + q < len(w):
            j = i
            while j + q < len(w) and w[j] == w[j + q]:
                j += 1
            size = j - i + q
            if j > i and size >= max(6, 4 * q) and not any(w[i : j + q - d] == w[i + d : j + q] for d in range(1, q)):
                found.append((i, size, q))
            i = j + (j == i)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_periodic_runs_equal_a_search_of_all_periods():
    for seed in range(300):
        pick, texts = random.Random(seed), []
        for _ in range(pick.randrange(5)):
            letters = pick.choice([1, 2, 3])
            blocks = [[pick.randrange(letters) for _ in range(pick.choice([1, 2, 3, 5, 6, 7, 19, 20]))] for _ in range(pick.randrange(6))]
            texts.append([w for b in blocks for w in (b * pick.randrange(1, 7))[: pick.randrange(1, 120)]])
        bounds = np.cumsum([0, *map(len, texts)])
        found = periodic_runs.find_runs(np.array([w for t in texts for w in t], np.int64), bounds)
        assert found.tolist() == sorted([i, *run] for i, t in enumerate(texts) for run in plain_runs(t))


def test_periodic_runs_collapse_to_their_first_period(documents):
    rows = documents((10, "so a b\na b a b  a b end"), *ODD).withColumn("period", F.lit("kept"))
    found = {r.doc_id: r for r in periodic_runs.periodic_runs(rows).collect()}
    assert [tuple(r) for r in found[10].runs] == [(1, 8, 2)] and found[10].collapsed == "so a b end"
    assert [tuple(r) for r in found[5].runs] == [(0, 30_000, 1)] and found[5].collapsed == "x"
    assert (found[1].runs, found[1].collapsed, found[3].collapsed, found[4].collapsed) == ([], "", "", "solo")
    assert found[10].period == "kept"
    assert periodic_runs.periodic_runs(rows.where("false")).count() == 0


def plain_passages(rows, window):
    """Words left of each text, by a set of all windows seen so far."""
    seen, kept = set(), {}
    for doc_id, text in sorted(dict(rows).items()):
        w = words(text)
        gone = [False] * len(w)
        for i in range(len(w) - window + 1):
            now = tuple(w[i : i + window])
            if now in seen:
                gone[i : i + window] = [True] * window
            seen.add(now)
        kept[doc_id] = " ".join(x for x, g in zip(w, gone) if not g)
    return kept


@pytest.mark.parametrize("leaves", [repeated_passages.TREE_LEAVES, 3])
def test_repeated_passages_equal_a_set_of_windows(documents, monkeypatch, leaves):
    monkeypatch.setattr(repeated_passages.repeats, "__defaults__", (leaves,))
    pick = random.Random(7)
    pool = [" ".join(pick.choice("abcdefgh") * pick.randrange(1, 3) for _ in range(40)) for _ in range(12)]
    texts = []
    for _ in range(60):
        part = [" ".join(pick.choice(pool).split()[pick.randrange(15) :]) for _ in range(pick.randrange(4))]
        texts.append(pick.choice([" ", "\n"]).join([*part, *(str(pick.randrange(99)) for _ in range(9))]))
    rows = [*((100 + i, t) for i, t in enumerate(texts)), (90, "a b c " * 20), (91, "b c a " * 9), *ODD]
    found = repeated_passages.drop_repeated_passages(documents(*rows).withColumn("place", F.lit("kept"))).collect()
    assert {r.doc_id: r.kept for r in found} == plain_passages(rows, 20)
    assert len(found) == len(rows) and all(r.place == "kept" and r.n_words - r.n_removed == len(words(r.kept)) for r in found)


def test_repeated_passages_without_ids_or_rows(documents):
    text = " ".join(map(str, range(25)))
    found = repeated_passages.drop_repeated_passages(documents((None, text), (None, None), (1, text))).collect()
    assert sorted((r.doc_id is None, r.n_removed) for r in found) == [(False, 25), (True, 0), (True, 0)]
    assert repeated_passages.drop_repeated_passages(documents((1, "a")).where("false")).count() == 0


def test_vector_hashes_equal_the_libraries():
    text = "é a bc def ghij klmno pqrstu vwxyz12 " + "q" * 40 + " it's THE end"
    found = importance.Sequences(importance.pa.array([text, None, "a", "the end"]))
    held = [found.bytes[a : a + n] for a, n in zip(found.starts, found.sizes)]
    assert b"the end" in held and b"end a" not in held
    assert found.checksums(np.arange(len(held))).tolist() == [zlib.crc32(x) for x in held]
    whole = [i for i, x in enumerate(held) if len(x) % 8 == 0]
    assert whole and [int(found.keys()[i]) for i in whole] == [xxhash.xxh64_intdigest(held[i]) for i in whole]


def plain_draw(rows, target, percent):
    """Features, weight, score and rank of each text, feature by feature."""

    def features(text):
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return w, [zlib.crc32(" ".join(w[i : i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(w) - n + 1)]

    found = [(i, *features(t)) for i, t in rows]
    s, t = Counter(b for _, _, f in found for b in f), Counter(b for text in target for b in features(text)[1])
    s_all, t_all = sum(s.values()) + 10_000, sum(t.values()) + 10_000
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * s_all / ((s[b] + 1) * t_all))) for b in s}
    scored = []
    for i, w, f in found:
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in f)
        scored.append((i, len(w), len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    eligible = sorted((r for r in scored if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    rank = {r[0]: k + 1 for k, r in enumerate(eligible[: percent * len(eligible) // 100])}
    return {r[0]: (*r[1:], rank.get(r[0])) for r in scored}


def test_draw_equals_a_plain_computation(documents, spark):
    pick = random.Random(3)
    text = lambda n: " ".join(pick.choice(["Tea", "has", "été", "no", "cup's", "42"]) for _ in range(n))
    rows, target = [(100 + i, text(pick.randrange(15, 60))) for i in range(80)] + [r for r in ODD if r[0] != 4], [text(9), None]
    items = spark.createDataFrame([(t,) for t in target], "text string")
    found = importance.draw_by_importance(documents(*rows), items, 30).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == plain_draw(rows, target, 30)
    empty = documents((1, "a")).where("false")
    assert importance.draw_by_importance(empty, items).count() == 0
    odd = importance.draw_by_importance(documents((None, text(30)), (None, text(30)), (4, "solo"), (4, "solo")), empty, 50).collect()
    assert sorted(r["rank"] or 0 for r in odd) == [0, 0, 0, 1]
