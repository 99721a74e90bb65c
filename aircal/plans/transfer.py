"""How far a calibration carries: to other sensors, and over the weeks after its fit."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aircal.config import DATA_ORIGIN, job
from aircal.fields import LINEAR_FEATURES
from aircal.models.linear import fit_linear, fit_on_others, predict_linear
from aircal.operators.metrics import METRICS, evaluate
from aircal.operators.placement import place
from aircal.operators.prepare import remove_outliers
from aircal.plans.calibration import MIN_TRAIN_ROWS
from aircal.plans.common import sensor_hours, station_hours
from aircal.sources.tables import Tables


def trimmed_set(spark: SparkSession, source: str, target: str = "ref_no2") -> DataFrame:
    """Aligned hours of the linear features and ``target``, without outlying hours.

    Outliers go on each side by itself before the sides are paired: from a sensor's series
    if any feature lies far out, from a station's if the target does.
    """
    inputs = remove_outliers(sensor_hours(spark, source, LINEAR_FEATURES).drop("n"), ["sensor"], LINEAR_FEATURES)
    targets = remove_outliers(station_hours(spark, source, [target]), ["station"], [target])
    placed = place(inputs, Tables(spark, source).colocations(), ["sensor"], "hour")
    return placed.join(targets, ["station", "hour"]).select("sensor", "hour", *LINEAR_FEATURES, F.col(target).alias("target"))


def _scored(rows: DataFrame, models: DataFrame, keys) -> DataFrame:
    return predict_linear(rows, models, keys, LINEAR_FEATURES).withColumnRenamed("target", "truth")


@job
def transfer_calibration(spark: SparkSession, source: str, target: str = "ref_no2") -> DataFrame:
    """Error of each sensor under a linear model that all other sensors taught.

    It shows what to expect of a sensor that never stood beside a station.
    """
    data = trimmed_set(spark, source, target).persist(StorageLevel.MEMORY_AND_DISK)
    models = fit_on_others(data, "sensor", LINEAR_FEATURES, "target", MIN_TRAIN_ROWS).persist(StorageLevel.MEMORY_AND_DISK)
    metrics = evaluate(_scored(data, models, ["sensor"]), ["sensor"]).withColumnRenamed("n_test", "n")
    return metrics.join(models.select("sensor", F.col("n_train").alias("n_fit")), "sensor").select("sensor", "n_fit", "n", "zero_truths", *METRICS)


def week_of(hour, origin=DATA_ORIGIN) -> F.Column:
    """Whole weeks since ``origin``; negative before it."""
    return F.floor((F.unix_seconds(hour) - int(origin.timestamp())) / (7 * 86400)).cast("int")


@job
def calibration_ageing(spark: SparkSession, source: str, target: str = "ref_no2") -> DataFrame:
    """Error of each week's linear calibration in every later week of the same sensor.

    A row is copied once per earlier week with a model, so the work follows the size of
    the result.
    """
    data = trimmed_set(spark, source, target).withColumn("week", week_of("hour")).persist(StorageLevel.MEMORY_AND_DISK)
    models = fit_linear(data, ["sensor", "week"], LINEAR_FEATURES, "target", MIN_TRAIN_ROWS)
    aged = models.select("sensor", F.col("week").alias("fit_week"), "intercept", "coef")
    # Each later week of the sensor is paired with the model before its rows are.
    weeks = data.select("sensor", F.col("week").alias("score_week")).distinct().join(aged, "sensor").where("score_week > fit_week")
    scored = _scored(data.withColumnRenamed("week", "score_week").join(weeks.select("sensor", "score_week", "fit_week"), ["sensor", "score_week"]), aged, ["sensor", "fit_week"])
    metrics = evaluate(scored, ["sensor", "fit_week", "score_week"]).withColumnRenamed("n_test", "n")
    return metrics.select("sensor", "fit_week", "score_week", (F.col("score_week") - F.col("fit_week")).alias("age_weeks"), "n", "zero_truths", *METRICS)
