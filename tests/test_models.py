"""Calibration models: the grouped least squares against NumPy, tree
ensembles' guarantees, and the model registry round trip."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from aircal.config import DATA_ORIGIN
from aircal.models.linear import fit_linear, predict_linear
from aircal.plans import virtual

from comparing import data_dir


def _synthetic(spark, n=120, seed=1):
    rng = np.random.default_rng(seed)
    rows = []
    for s in ("a", "b"):
        x = rng.normal(size=(n, 3)) * [5, 1, 20] + [200, 30, 50]
        y = 0.7 * x[:, 0] - 2.0 * x[:, 1] + 0.01 * x[:, 2] + rng.normal(size=n)
        rows += [(s, i, *map(float, x[i]), float(y[i])) for i in range(n)]
    return spark.createDataFrame(rows, "sensor string, i int, f0 double, f1 double, f2 double, y double")


def test_grouped_least_squares_matches_lstsq(spark):
    df = _synthetic(spark)
    models_df = fit_linear(df, ["sensor"], ["f0", "f1", "f2"], "y", min_rows=20)
    got = {r.sensor: (r.intercept, r.coef) for r in models_df.collect()}
    pdf = df.toPandas()
    for s, g in pdf.groupby("sensor"):
        a = np.column_stack([np.ones(len(g)), g[["f0", "f1", "f2"]].to_numpy()])
        beta = np.linalg.lstsq(a, g["y"].to_numpy(), rcond=None)[0]
        assert np.allclose([got[s][0], *got[s][1]], beta, rtol=1e-9, atol=1e-9)
    pred = predict_linear(df, models_df, ["sensor"], ["f0", "f1", "f2"]).first()
    assert pred.prediction is not None


def test_linear_fit_needs_twenty_rows(spark):
    df = _synthetic(spark, n=19)
    assert fit_linear(df, ["sensor"], ["f0", "f1", "f2"], "y", min_rows=20).count() == 0


def _best_gain(x, y, w, least):
    """Largest drop in squared error over every midpoint of every feature."""
    gains = [0.0]
    for f in range(x.shape[1]):
        values = np.unique(x[w > 0, f])
        for middle in (values[1:] + values[:-1]) / 2:
            low = x[:, f] <= middle
            if min(w[low].sum(), w[~low].sum()) >= least:
                gains.append((w[low] @ y[low]) ** 2 / w[low].sum() + (w[~low] @ y[~low]) ** 2 / w[~low].sum() - (w @ y) ** 2 / w.sum())
    return max(gains)


def test_saved_model_predicts_exactly_as_before(spark):
    rows = virtual.model_roundtrip(spark, data_dir("sf0.01")).collect()
    assert rows and all(r.same for r in rows)


def test_backtest_scores_only_hours_after_the_cut(spark):
    out = virtual.backtest(spark, data_dir("sf0.01"), write=False)
    cut = virtual.BACKTEST_CUT
    assert out.count() > 0
    assert out.where(F.col("hour") < F.lit(cut)).count() == 0


def test_backtest_ignores_models_of_earlier_runs(spark):
    src, early = data_dir("sf0.01"), DATA_ORIGIN
    assert virtual.backtest(spark, src, write=False).count() > 0
    # No sensor has any history before the first hour, so none has a model.
    assert virtual.backtest(spark, src, cut=early, write=False).count() == 0
    assert virtual.virtual_sensor_estimates(spark, src, cut=early, write=False).count() == 0


def test_five_saved_models_score_the_later_period(spark):
    src = data_dir("sf0.01")
    found = virtual.backtest_saved_models(spark, src).toPandas()
    wide = found.pivot(index=["sensor", "hour"], columns="model", values="prediction")
    assert sorted(wide.columns) == ["boosting", "forest", "linear", "neighbours", "short_boosting"]
    assert len(wide) > 0 and wide.notna().all(axis=None)
    linear = virtual.backtest(spark, src, write=False).toPandas().set_index(["sensor", "hour"]).prediction
    assert (wide.linear - linear).abs().max() < 1e-9 and len(linear) == len(wide)
    errors = found.assign(error=(found.truth - found.prediction).abs()).pivot_table(index="sensor", columns="model", values="error")
    errors = errors[found[found.model == "linear"].groupby("sensor").size() >= 50]
    for name in ("forest", "boosting", "short_boosting"):
        assert (errors[name] <= 1.3 * errors.neighbours + 1).all()
