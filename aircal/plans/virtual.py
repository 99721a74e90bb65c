"""Virtual sensors: saved per-sensor calibrations applied to new readings.

A model is fitted per sensor, saved under ``NO2_<sensor>`` with a version and
its input schema, loaded back by name and version, checked against the
input, and applied on the executors as a column expression.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aircal.config import job, output_path, utc
from aircal.fields import LINEAR_FEATURES, MODEL_FEATURES
from aircal.models import store, trees
from aircal.models.knn import knn_predict
from aircal.models.linear import fit_linear, predict_linear
from aircal.plans.calibration import MIN_TRAIN_ROWS, linear_fit_and_predict, split_calibration_set
from aircal.plans.common import calibration_set, sensor_hours
from aircal.sources.sinks import write_by_day, write_table

BACKTEST_CUT = dt.datetime(2025, 6, 16, tzinfo=dt.timezone.utc)
MODEL_VERSION = 1


def model_name(prefix: str = "NO2_") -> F.Column:
    return F.concat(F.lit(prefix), F.col("sensor"))


def _score_loaded(df: DataFrame, loaded: DataFrame, out: str) -> DataFrame:
    """Check ``df`` against the loaded models' schema, then apply them per sensor."""
    store.check_input(df, store.saved_schema(loaded))
    return predict_linear(df, loaded.select("sensor", "intercept", "coef"), ["sensor"], LINEAR_FEATURES, out)


@job
def model_roundtrip(spark: SparkSession, source: str, target: str = "ref_no2", version: int = MODEL_VERSION) -> DataFrame:
    """Save every sensor's linear calibration with its input schema, load it by
    name and version, and show it predicts the test hours exactly as before."""
    data = split_calibration_set(spark, source, target)
    models, before = linear_fit_and_predict(data)
    root = output_path(spark, "models", "roundtrip")
    schema = store.input_schema(data, LINEAR_FEATURES)
    saved = store.save_models(models, root, model_name(), version, schema)
    loaded = store.load_models(spark, root, version, saved)
    test = data.where(F.col("split") == "test")
    after = _score_loaded(test, loaded, "after").select("sensor", "hour", "after")
    return (
        before.join(after, ["sensor", "hour"])
        .select("sensor", "hour", F.col("prediction").alias("before"), "after")
        .withColumn("same", F.col("before") == F.col("after"))
    )


def fit_and_register(data: DataFrame, cut, version: int, root: str) -> DataFrame:
    """Fit on all aligned hours before ``cut`` (no split), save, and load these models back."""
    models = fit_linear(data.where(F.col("hour") < F.lit(utc(cut))), ["sensor"], LINEAR_FEATURES, "target", MIN_TRAIN_ROWS)
    saved = store.save_models(models, root, model_name(), version, store.input_schema(data, LINEAR_FEATURES))
    return store.load_models(data.sparkSession, root, version, saved)


@job
def backtest(
    spark: SparkSession, source: str, target: str = "ref_no2", cut=BACKTEST_CUT, version: int = MODEL_VERSION, write: bool = True
) -> DataFrame:
    """Score every aligned hour from ``cut`` on with the sensor's saved model
    (fitted on the hours before ``cut``), with no split and no refit."""
    root = output_path(spark, "models", "backtest")
    data = calibration_set(spark, source, target).persist(StorageLevel.MEMORY_AND_DISK)
    loaded = fit_and_register(data, cut, version, root)
    later = data.where(F.col("hour") >= F.lit(utc(cut)))
    scored = _score_loaded(later, loaded, "prediction").select(
        "sensor", "hour", F.col("target").alias("truth"), "prediction"
    )
    if write:
        scored = scored.persist(StorageLevel.MEMORY_AND_DISK)
        write_table(scored, output_path(spark, "backtest", "predictions"), "sensor")
    return scored


@job
def backtest_saved_models(
    spark: SparkSession, source: str, target: str = "ref_no2", cut=BACKTEST_CUT, version: int = MODEL_VERSION, write: bool = True
) -> DataFrame:
    """Score every aligned hour from ``cut`` on with each sensor's five saved models.

    The linear model, the three tree ensembles and the nearest neighbours are fitted on all
    hours before ``cut`` of sensors with at least ``MIN_TRAIN_ROWS`` of them, saved, and
    loaded again; nothing is refitted. Without such a sensor there are no rows.
    """
    root = output_path(spark, "models", "backtest_saved_models")
    data = calibration_set(spark, source, target).persist(StorageLevel.MEMORY_AND_DISK)
    history, later = (data.where(when) for when in (F.col("hour") < F.lit(utc(cut)), F.col("hour") >= F.lit(utc(cut))))
    enough = history.groupBy("sensor").count().where(F.col("count") >= MIN_TRAIN_ROWS).select("sensor")

    fitted = {name: trees.fit_grouped(history, ["sensor"], MODEL_FEATURES, "target", p, MIN_TRAIN_ROWS) for name, p in trees.ENSEMBLES.items()}
    fitted["neighbours"] = history.join(enough, "sensor").select("sensor", "hour", *MODEL_FEATURES, "target")

    scored = _score_loaded(later, fit_and_register(data, cut, version, f"{root}/linear"), "prediction").select("sensor", "hour", "prediction")
    scored = scored.withColumn("model", F.lit("linear"))
    for name, models in fitted.items():
        saved = store.save_models(models, f"{root}/{name}", model_name(f"{name}_"), version, store.input_schema(data, MODEL_FEATURES))
        loaded = store.load_models(spark, f"{root}/{name}", version, saved)
        store.check_input(later, store.saved_schema(loaded))
        if name == "neighbours":
            found = knn_predict(loaded, later, ["sensor"], MODEL_FEATURES)
        else:
            found = trees.predict_grouped(later, loaded, ["sensor"], MODEL_FEATURES, "hour")
        scored = scored.unionByName(found.withColumn("model", F.lit(name)))
    truth = later.select("sensor", "hour", F.col("target").alias("truth"))
    out = scored.join(truth, ["sensor", "hour"]).select("sensor", "hour", "model", "truth", "prediction")
    return write_table(out, output_path(spark, "backtest", "saved_models"), "model").select(out.columns) if write else out


@job
def virtual_sensor_estimates(
    spark: SparkSession, source: str, target: str = "ref_no2", cut=BACKTEST_CUT, version: int = MODEL_VERSION, write: bool = True
) -> DataFrame:
    """Hourly NO2 estimates for every sensor hour from ``cut`` on with complete
    inputs, station value or not: the fleet's calibrated output."""
    root = output_path(spark, "models", "virtual")
    loaded = fit_and_register(calibration_set(spark, source, target), cut, version, root)
    hours = sensor_hours(spark, source, LINEAR_FEATURES, start=cut)
    est = _score_loaded(hours, loaded, "estimate").select("sensor", "hour", "estimate")
    if write:
        est = est.persist(StorageLevel.MEMORY_AND_DISK)
        write_by_day(est, output_path(spark, "virtual", "estimates"), "hour")
    return est
