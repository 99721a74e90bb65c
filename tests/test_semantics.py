"""Edge cases of the cleaning, bucketing, outlier, range, correlation,
rounding, metric and split rules, on small rows built here."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from aircal.functions.exprs import bucket_start, round_half_even
from aircal.operators.prepare import remove_outliers
from aircal.plans.calibration import with_split

UTC = dt.timezone.utc


def test_bucket_counts_from_origin_not_epoch(spark):
    origin = dt.datetime(2024, 1, 1, tzinfo=UTC)
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 0, 7, tzinfo=UTC),), (dt.datetime(2023, 12, 31, 23, 59, tzinfo=UTC),)], "ts timestamp")
    got = [r[0] for r in df.select(bucket_start("ts", 70, origin)).collect()]
    assert got[0].replace(tzinfo=None) == dt.datetime(2024, 1, 1, 0, 0)
    # Before the origin the same rule applies: the bucket starting 70 minutes earlier.
    assert got[1].replace(tzinfo=None) == dt.datetime(2023, 12, 31, 22, 50)


def test_outliers_drop_only_the_far_value_and_nothing_for_a_constant(spark):
    rows = [("s", i, 0.0, 5.0) for i in range(20)] + [("s", 20, 100.0, 5.0)]
    df = spark.createDataFrame(rows, "sensor string, i int, a double, c double")
    kept = remove_outliers(df, ["sensor"], ["a", "c"])
    assert sorted(r.i for r in kept.collect()) == list(range(20))
    const = remove_outliers(df, ["sensor"], ["c"])
    assert const.count() == 21


def test_round_half_even_like_numpy(spark):
    vals = [0.05, 0.15, 0.25, 0.35, 0.45, 2.675, -0.25]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 1)).collect()]
    assert got == [float(np.round(v, 1)) for v in vals] == [0.0, 0.2, 0.2, 0.4, 0.4, 2.7, -0.2]


@pytest.mark.parametrize("n,n_test", [(10, 2), (11, 3), (15, 3), (1, 1), (96, 20)])
def test_split_takes_the_last_ceil_fifth(spark, n, n_test):
    base = dt.datetime(2025, 6, 2, tzinfo=UTC)
    # Rows spread over several days so the split crosses day buckets.
    rows = [("s", base + dt.timedelta(hours=7 * i)) for i in range(n)]
    df = spark.createDataFrame(rows, "sensor string, hour timestamp")
    out = sorted((r.hour, r.split) for r in with_split(df).collect())
    assert [s for _, s in out] == ["train"] * (n - n_test) + ["test"] * n_test
