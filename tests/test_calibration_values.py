"""Linear calibration jobs and fleet percentiles against plain NumPy and pandas computations."""

import numpy as np
import pytest

from aircal.fields import LINEAR_FEATURES
from aircal.plans import calibration

from comparing import data_dir

FEATURES = list(LINEAR_FEATURES)


@pytest.fixture(scope="module")
def series(spark):
    """Per sensor: coefficients, test hours with inputs, truth and prediction of a direct fit."""
    rows = calibration.split_calibration_set(spark, data_dir("sf0.001"), "ref_no2").toPandas()
    found = {}
    for sensor, data in rows.groupby("sensor"):
        train, test = (data[data.split == s] for s in ("train", "test"))
        if len(train) < calibration.MIN_TRAIN_ROWS:
            continue
        x, y = train[FEATURES].to_numpy(float), train.target.to_numpy(float)
        slopes = np.linalg.lstsq(x - x.mean(axis=0), y - y.mean(), rcond=None)[0]
        intercept = y.mean() - x.mean(axis=0) @ slopes
        test = test.assign(prediction=test[FEATURES].to_numpy(float) @ slopes + intercept).set_index("hour")
        found[sensor] = (len(train), dict(zip(["intercept", *FEATURES], [intercept, *slopes])), test)
    assert found
    return found


def test_linear_coefficients(spark, series):
    rows = calibration.linear_coefficients(spark, data_dir("sf0.001")).collect()
    assert {(r.sensor, r.term) for r in rows} == {(s, t) for s, (_, terms, _) in series.items() for t in terms}
    for r in rows:
        n_train, terms, _ = series[r.sensor]
        assert r.n_train == n_train and r.coef == pytest.approx(terms[r.term], rel=1e-5, abs=1e-7)


def test_metrics_wide_and_long(spark, series):
    wide = calibration.calibration_metrics(spark, data_dir("sf0.001")).toPandas().set_index("sensor")
    assert set(wide.index) == set(series)
    for sensor, (_, _, test) in series.items():
        y, p = test.target.round(1), test.prediction.round(1)
        mse = ((y - p) ** 2).mean()
        plain = {"mae": (y - p).abs().mean(), "mse": mse, "rmse": mse**0.5, "r2": 1 - mse / y.var(ddof=0)}
        assert wide.n_test[sensor] == len(test)
        for name, value in plain.items():
            assert wide[name][sensor] == pytest.approx(value, abs=0.0051), (sensor, name)
    long = calibration.metrics_long(spark, data_dir("sf0.001")).toPandas()
    assert len(long) == 5 * len(series) and set(long.model) == {"linear"}
    for r in long.itertuples():
        assert r.value == pytest.approx(wide[r.metric.lower()][r.sensor], nan_ok=True)


def test_result_table_and_prediction_series(spark, series):
    table = calibration.result_table(spark, data_dir("sf0.001")).toPandas()
    assert len(table) == sum(len(test) for _, _, test in series.values())
    for sensor, rows in table.groupby("sensor"):
        test = series[sensor][2].loc[rows.hour]
        assert np.allclose(rows.truth, test.target.round(1)) and np.allclose(rows[FEATURES], test[FEATURES])
        assert np.abs(rows.prediction.to_numpy() - test.prediction.to_numpy()).max() < 0.0501
    stacked = calibration.prediction_series(spark, data_dir("sf0.001")).toPandas()
    assert set(stacked.series) == {"ground_truth", "linear", "neighbours"}
    for sensor, rows in stacked[stacked.series == "linear"].groupby("sensor"):
        assert np.allclose(rows.value, series[sensor][2].loc[rows.hour].prediction, atol=1e-4)
