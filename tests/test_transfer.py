"""Calibrations applied to other sensors and later weeks, against plain NumPy loops."""

import numpy as np
import pandas as pd

from comparing import data_dir

from aircal.fields import LINEAR_FEATURES
from aircal.models.linear import fit_on_others
from aircal.plans import transfer

FEATURES = list(LINEAR_FEATURES)


def plain_fit(rows):
    x, y = rows[FEATURES].to_numpy(), rows.target.to_numpy()
    centre = x.mean(axis=0)
    varying = np.ptp(x, axis=0) > 0
    slopes = np.linalg.lstsq((x - centre) * varying, y - y.mean(), rcond=1e-12)[0]
    return lambda other: (other[FEATURES].to_numpy() - centre) @ slopes + y.mean()


def plain_errors(rows, predict):
    y, p = np.round(rows.target.to_numpy(), 1), np.round(predict(rows), 1)
    return len(y), np.abs(y - p).mean(), ((y - p) ** 2).mean()


def same(row, wanted):
    n, mae, mse = wanted
    assert row.n == n and abs(row.mae - mae) < 0.011 and abs(row.mse - mse) < 0.011 * max(1, mse)


def test_each_sensor_is_judged_by_a_fit_on_all_others(spark):
    source = data_dir("sf0.001")
    data = transfer.trimmed_set(spark, source).toPandas()
    found = {r.sensor: r for r in transfer.transfer_calibration(spark, source).collect()}
    others = {s: data[data.sensor != s] for s in data.sensor.unique()}
    assert set(found) == {s for s, rows in others.items() if len(rows) >= 20}
    for sensor, row in found.items():
        assert row.n_fit == len(others[sensor])
        same(row, plain_errors(data[data.sensor == sensor], plain_fit(others[sensor])))


def test_a_lone_sensor_has_no_others(spark):
    rows = spark.createDataFrame([("a", float(i), float(i)) for i in range(50)], "sensor string, x double, target double")
    assert fit_on_others(rows, "sensor", ["x"]).count() == 0


def test_each_week_is_scored_by_every_earlier_fit(spark):
    source = data_dir("sf0.001")
    data = transfer.trimmed_set(spark, source).toPandas()
    data["week"] = (data.hour - pd.Timestamp("2025-06-02")) // pd.Timedelta(days=7)
    wanted = {}
    for (sensor, week), rows in data.groupby(["sensor", "week"]):
        if len(rows) >= 20:
            for later, scored in data[(data.sensor == sensor) & (data.week > week)].groupby("week"):
                wanted[sensor, week, later] = plain_errors(scored, plain_fit(rows))
    found = {(r.sensor, r.fit_week, r.score_week): r for r in transfer.calibration_ageing(spark, source).collect()}
    assert set(found) == set(wanted) and wanted
    for key, row in found.items():
        assert row.age_weeks == key[2] - key[1]
        same(row, wanted[key])
