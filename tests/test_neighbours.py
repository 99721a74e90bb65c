"""Blocked neighbour search against all distances, and what it skips."""

import datetime as dt

import numpy as np

from aircal.models import knn

START = dt.datetime(2025, 6, 2, tzinfo=dt.timezone.utc)
FEATURES = ["a", "b", "c"]


def table(spark, x, y, first):
    rows = [("s", START + dt.timedelta(hours=first + i), *map(float, v), float(t)) for i, (v, t) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, "sensor string, hour timestamp, a double, b double, c double, target double")


def test_far_blocks_are_skipped_and_neighbours_stay_exact(spark, monkeypatch):
    monkeypatch.setattr(knn, "DISTANCES", 500)
    rng = np.random.default_rng(2)
    # Three places far apart, whole numbers so that many distances are equal.
    place = rng.choice([0, 300, 900], 500)
    x = np.round(rng.normal(size=(500, 3)) * [3, 2, 1]) + np.stack([place, -place, place * 0], axis=1)
    y = rng.normal(size=500)
    train, query = table(spark, x[:400], y[:400], 0), table(spark, x[400:], y[400:], 400)
    found = {r.hour.astimezone(dt.timezone.utc): r.prediction for r in knn.knn_predict(train, query, ["sensor"], FEATURES).collect()}
    assert len(found) == 100
    for i in range(400, 500):
        nearest = np.argsort(((x[:400] - x[i]) ** 2).sum(axis=1), kind="stable")[:5]
        assert np.isclose(found[START + dt.timedelta(hours=i)], y[nearest].mean())


def test_blocks_out_of_reach_are_left_out(spark):
    blocks = lambda name, values: spark.createDataFrame([("s", b, float(v)) for b, v in values], f"sensor string, {name} bigint, a double")
    query = blocks("_qb", [(1, 0), (1, 2), (2, 100)])
    train = blocks("_tb", [(10, 1), (10, 3), (11, 6), (12, 50), (13, 99), (13, 103)])
    pairs = lambda k: sorted((r["_qb"], r["_tb"]) for r in knn.near_blocks(query, train, ["sensor"], ["a"], k).collect())
    assert pairs(2) == [(1, 10), (2, 13)]
    assert pairs(3) == [(1, 10), (1, 11), (2, 12), (2, 13)]
    assert len(pairs(7)) == 8  # fewer training rows than asked for: all count
