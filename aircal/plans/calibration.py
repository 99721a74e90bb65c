"""Calibration jobs: the chronological split, the per-sensor linear and
neighbour models, their metrics and the tables derived for review."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aircal.config import job
from aircal.fields import DIFFERENCES, LINEAR_FEATURES, MODEL_FEATURES, POLLUTANTS, require_fields
from aircal.functions.exprs import exact_ceil_fraction
from aircal.models.knn import knn_predict
from aircal.models.linear import coefficients_long, fit_linear, predict_linear
from aircal.operators.metrics import evaluate, metrics_long as melt_metrics, require_columns, rounded_results
from aircal.operators.series import positions
from aircal.plans.common import calibration_set

MIN_TRAIN_ROWS = 20
TEST_FRACTION = 0.2


def with_split(df: DataFrame, keys=("sensor",), order: str = "hour", test_fraction: float = TEST_FRACTION) -> DataFrame:
    """Mark the last ``ceil(test_fraction * n)`` rows of each series by ``order`` as 'test'.

    The split goes by row count, not duration. Positions are computed per
    series and day (see ``positions``), never with a whole-series window.
    """
    keys = list(keys)
    p = positions(df, keys, order)
    n_test = exact_ceil_fraction(F.col("series_rows"), test_fraction)
    split = F.when(F.col("position") > F.col("series_rows") - n_test, F.lit("test")).otherwise(F.lit("train"))
    return p.withColumn("split", split).drop("position", "series_rows")


def split_calibration_set(
    spark: SparkSession, source: str, target: str = "ref_no2", start=None, stop=None
) -> DataFrame:
    """The aligned hourly set with its split, persisted for the fits that reuse it."""
    require_fields([target], POLLUTANTS, "pollutant")
    # The split reads the set in several branches; build it once.
    aligned = calibration_set(spark, source, target, start, stop).persist(StorageLevel.MEMORY_AND_DISK)
    return with_split(aligned).persist(StorageLevel.MEMORY_AND_DISK)


def linear_fit_and_predict(data: DataFrame, keys=("sensor",), order: str = "hour", min_rows: int = MIN_TRAIN_ROWS):
    """Fit per series on 'train' rows and predict its 'test' rows.

    Returns ``(models, predictions)``; predictions carry ``keys, order, truth, prediction``.
    """
    keys = list(keys)
    train = data.where(F.col("split") == "train")
    test = data.where(F.col("split") == "test")
    # Fitted once even when also saved: sums taken in another order differ in the last digits.
    models = fit_linear(train, keys, LINEAR_FEATURES, "target", min_rows).persist(StorageLevel.MEMORY_AND_DISK)
    pred = predict_linear(test, models, keys, LINEAR_FEATURES).select(
        *keys, order, F.col("target").alias("truth"), "prediction"
    )
    return models, pred


def knn_fit_and_predict(data: DataFrame, keys=("sensor",), order: str = "hour", k: int = 5) -> DataFrame:
    keys = list(keys)
    train = data.where(F.col("split") == "train")
    test = data.where(F.col("split") == "test")
    pred = knn_predict(train, test, keys, MODEL_FEATURES, "target", order, k)
    return test.select(*keys, order, F.col("target").alias("truth")).join(pred, [*keys, order])


@job
def chronological_split(spark: SparkSession, source: str, target: str = "ref_no2") -> DataFrame:
    """Per sensor, the last fifth of the aligned hours (rounded up) as 'test', the rest 'train'."""
    return split_calibration_set(spark, source, target).select("sensor", "hour", "split")


@job
def linear_calibration(spark: SparkSession, source: str, target: str = "ref_no2") -> DataFrame:
    """Per-sensor least-squares model of station NO2 on eight raw sensor fields,
    fitted on training hours and applied to test hours."""
    _, pred = linear_fit_and_predict(split_calibration_set(spark, source, target))
    return pred


@job
def linear_coefficients(spark: SparkSession, source: str, target: str = "ref_no2") -> DataFrame:
    """Intercept and slopes of each sensor's linear calibration, with its training row count."""
    models, _ = linear_fit_and_predict(split_calibration_set(spark, source, target))
    return coefficients_long(models, ["sensor"], LINEAR_FEATURES)


@job
def calibration_metrics(spark: SparkSession, source: str, target: str = "ref_no2") -> DataFrame:
    """Error metrics of each sensor's linear calibration on its test hours."""
    _, pred = linear_fit_and_predict(split_calibration_set(spark, source, target))
    return evaluate(pred, ["sensor"])


@job
def result_table(spark: SparkSession, source: str, target: str = "ref_no2") -> DataFrame:
    """Rounded truth and prediction beside the unrounded inputs, per test hour."""
    data = split_calibration_set(spark, source, target)
    _, pred = linear_fit_and_predict(data)
    require_columns(pred, ["truth", "prediction"])
    inputs = data.select("sensor", "hour", *LINEAR_FEATURES)
    return rounded_results(pred).join(inputs, ["sensor", "hour"]).select(
        "sensor", "hour", "truth", "prediction", *LINEAR_FEATURES
    )


@job
def metrics_long(spark: SparkSession, source: str, target: str = "ref_no2") -> DataFrame:
    """Linear calibration metrics melted to one row per sensor, model and metric."""
    _, pred = linear_fit_and_predict(split_calibration_set(spark, source, target))
    m = evaluate(pred, ["sensor"]).withColumn("model", F.lit("linear"))
    return melt_metrics(m, ["sensor", "model"])


@job
def knn_calibration(spark: SparkSession, source: str, target: str = "ref_no2", k: int = 5) -> DataFrame:
    """Per test hour, the mean target of the five nearest training hours of the same sensor."""
    return knn_fit_and_predict(split_calibration_set(spark, source, target), k=k)


@job
def prediction_series(spark: SparkSession, source: str, target: str = "ref_no2") -> DataFrame:
    """Ground truth and the exact models' predictions stacked as named series over test hours."""
    data = split_calibration_set(spark, source, target)
    truth = data.where(F.col("split") == "test").select(
        "sensor", "hour", F.lit("ground_truth").alias("series"), F.col("target").alias("value")
    )
    _, lin = linear_fit_and_predict(data)
    knn = knn_fit_and_predict(data)
    return truth.unionByName(_as_series(lin, "linear")).unionByName(_as_series(knn, "neighbours"))


def _as_series(pred: DataFrame, name: str) -> DataFrame:
    return pred.select("sensor", "hour", F.lit(name).alias("series"), F.col("prediction").alias("value"))


# Display units by substring of the field name; the first match wins.
UNIT_RULES = (("sht_humid", "%"), ("sht_temp", "°C"), ("w_a", "mV"))


@job
def series_overview(spark: SparkSession, source: str, target: str = "ref_no2") -> DataFrame:
    """Every prepared input series and the target in long form with a display unit."""
    data = calibration_set(spark, source, target)
    fields = list(LINEAR_FEATURES) + list(DIFFERENCES)
    entries = [F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in fields]
    entries.append(F.struct(F.lit(target).alias("field"), F.col("target").alias("value")))
    long_df = data.select("sensor", "hour", F.inline(F.array(*entries)))
    (n0, u0), *rest = UNIT_RULES
    unit = F.when(F.col("field").contains(n0), F.lit(u0))
    for needle, u in rest:
        unit = unit.when(F.col("field").contains(needle), F.lit(u))
    unit = unit.when(F.col("field") == target, F.lit("ppm"))
    return long_df.withColumn("unit", unit)
