"""Drift alerts on a per-sensor hourly gap series.

A calibrated sensor keeps a steady offset to its reference station. When the
daily mean offset leaves the sensor's own early level and stays away, the
electrodes are ageing or the sensor was disturbed; such runs are reported.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_moments(gaps: DataFrame, value: str = "gap", at: str = "hour") -> DataFrame:
    """Per sensor and UTC day: ``n``, ``mean`` and ``m2`` (sum of squared
    deviations from the day's mean) of ``value``."""
    return (
        gaps.groupBy("sensor", F.to_date(at).alias("day"))
        .agg(F.count(value).alias("n"), F.avg(value).alias("mean"), F.var_pop(value).alias("_var"))
        .where(F.col("n") > 0)
        .select("sensor", "day", "n", "mean", (F.col("_var") * F.col("n")).alias("m2"))
    )


def pooled_moments(daily: DataFrame, keys=("sensor",)) -> DataFrame:
    """Pool per-day ``n``, ``mean`` and ``m2`` into one mean and population SD
    per key, exactly (the parallel variance rule), without revisiting hours."""
    keys = list(keys)
    pooled = daily.groupBy(*keys).agg(
        F.sum("n").alias("base_hours"),
        (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("base_mean"),
    )
    spread = daily.join(pooled, keys).groupBy(*keys, "base_hours", "base_mean").agg(
        F.sum(F.col("m2") + F.col("n") * (F.col("mean") - F.col("base_mean")) ** 2).alias("_m2")
    )
    return spread.select(*keys, "base_hours", "base_mean", F.sqrt(F.col("_m2") / F.col("base_hours")).alias("base_sd"))


def drift_alerts(
    gaps: DataFrame, baseline_days: int = 7, z_threshold: float = 3.0, min_days: int = 3, value: str = "gap", at: str = "hour"
) -> DataFrame:
    """Runs of days whose mean ``value`` sits far from the sensor's baseline.

    The baseline is every non-NULL ``value`` of the sensor's first
    ``baseline_days`` calendar days with data: its mean and population SD.
    A later day drifts when its mean lies more than ``z_threshold`` standard
    errors (baseline SD over the root of the day's count) from the baseline
    mean; a sensor with a constant baseline raises nothing. An alert is a
    run of at least ``min_days`` consecutive calendar days drifting the same
    way; a day without data ends a run.

    Returns ``sensor, first_day, last_day, days, direction ('up'/'down'),
    mean_shift, max_z``. Values are reduced to per-day moments once; the
    baseline is pooled from them and the run search windows over a sensor's
    days, never its hours.
    """
    daily = (
        daily_moments(gaps, value, at)
        .withColumn("first_day", F.min("day").over(Window.partitionBy("sensor")))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    in_base = F.col("day") < F.date_add(F.col("first_day"), baseline_days)
    base = pooled_moments(daily.where(in_base)).where(F.col("base_sd") > 0)
    z = (F.col("mean") - F.col("base_mean")) / (F.col("base_sd") / F.sqrt(F.col("n")))
    drifting = (
        daily.where(~in_base)
        .join(base, "sensor")
        .withColumn("z", z)
        .where(F.abs(F.col("z")) > F.lit(z_threshold))
        .withColumn("direction", F.when(F.col("z") > 0, F.lit("up")).otherwise(F.lit("down")))
    )
    # Consecutive days of one direction share day minus their rank among its drifting days.
    rank = F.row_number().over(Window.partitionBy("sensor", "direction").orderBy("day"))
    runs = drifting.withColumn("_run", F.date_sub(F.col("day"), rank))
    alerts = runs.groupBy("sensor", "direction", "_run").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("days"),
        F.avg(F.col("mean") - F.col("base_mean")).alias("mean_shift"),
        F.max(F.abs("z")).alias("max_z"),
    )
    return alerts.where(F.col("days") >= min_days).select(
        "sensor", "first_day", "last_day", "days", "direction", "mean_shift", "max_z"
    )
