"""Analysis jobs on the aligned hourly data: the calibration set, residuals
and outlying hours."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aircal.config import job, output_path
from aircal.fields import (
    CHANNELS,
    CORRELATION_FIELDS,
    CROSS_COLUMNS,
    CROSS_ROWS,
    LINEAR_FEATURES,
    PLAUSIBLE_RANGES,
    POLLUTANTS,
    require_fields,
)
from aircal.functions.exprs import pearson
from aircal.operators.correlate import (
    correlation_long,
    pair_correlations,
    mask_out_of_range,
    matrix_wide,
)
from aircal.operators.drift import drift_alerts
from aircal.operators.placement import place
from aircal.operators.prepare import electrode_differences, outlier_rows, remove_outliers
from aircal.plans.common import calibration_set, hour_range_filter, sensor_hours, station_hours
from aircal.sources.sinks import write_csv_per_key, write_table
from aircal.sources.tables import Tables


@job
def prepare_calibration_set(
    spark: SparkSession, source: str, target: str = "ref_no2", start=None, stop=None, persist: bool = True
) -> DataFrame:
    """Hourly sensor inputs with electrode differences, aligned with the hourly
    target of the station each sensor sits at; persisted for the fits that follow."""
    require_fields([target], POLLUTANTS, "pollutant")
    df = calibration_set(spark, source, target, start, stop)
    return df.persist(StorageLevel.MEMORY_AND_DISK) if persist else df


@job
def residual_analysis(spark: SparkSession, source: str, start=None, stop=None, write: bool = True) -> DataFrame:
    """Station NO minus the sensor's NO electrode difference, per sensor hour.

    Outlying hours are removed on each side first (per sensor series and per
    station series, three population SDs), then the sides are paired by
    placement and aligned on the hour. The residual mixes units on purpose:
    it shows how far the raw signal is from the reference.
    """
    fields = ["raw_adc_no_w", "raw_adc_no_a"]
    inputs = sensor_hours(spark, source, fields, start=start, stop=stop).drop("n")
    inputs = remove_outliers(inputs, ["sensor"], fields)
    targets = hour_range_filter(station_hours(spark, source, ["ref_no"]), start, stop)
    targets = remove_outliers(targets, ["station"], ["ref_no"])
    inputs = electrode_differences(inputs, ["no"])
    placed = place(inputs, Tables(spark, source).colocations(), ["sensor"], "hour")
    out = placed.join(targets, ["station", "hour"]).select(
        "sensor",
        "hour",
        "station",
        "no_w_a",
        "ref_no",
        (F.col("ref_no") - F.col("no_w_a")).alias("residual"),
    )
    if write:
        out = out.persist(StorageLevel.MEMORY_AND_DISK)
        write_table(out, output_path(spark, "analysis", "residuals"), "sensor")
    return out


@job
def outlier_hours(spark: SparkSession, source: str, threshold: float = 3.0) -> DataFrame:
    """Hourly sensor rows the outlier rule removes, one row per triggering field."""
    fields = list(LINEAR_FEATURES)
    # Series statistics and the rows they judge come from the same hours; build them once.
    hours = sensor_hours(spark, source, fields).drop("n").persist(StorageLevel.MEMORY_AND_DISK)
    return outlier_rows(hours, ["sensor"], fields, "hour", threshold).select("sensor", "hour", "field", "value", "z")


def correlation_set(spark: SparkSession, source: str, start=None, stop=None) -> DataFrame:
    """Hourly rows holding all 27 correlation fields: 18 channels, three
    differences and six pollutants of the station the sensor sits at."""
    return calibration_set(
        spark, source, start=start, stop=stop, sensor_fields=CHANNELS, station_fields=POLLUTANTS
    ).drop("station")


@job
def correlation_analysis(spark: SparkSession, source: str, start=None, stop=None, write: bool = True) -> DataFrame:
    """Pearson r between every ordered pair of the 27 hourly fields, per sensor.

    Each sensor's square matrix is also exported as CSV (fields as rows and
    columns), one folder per sensor.
    """
    long_df = correlation_long(correlation_set(spark, source, start, stop), ["sensor"], CORRELATION_FIELDS)
    if write:
        long_df = long_df.persist(StorageLevel.MEMORY_AND_DISK)
        write_csv_per_key(
            matrix_wide(long_df, ["sensor"], CORRELATION_FIELDS), output_path(spark, "correlation", "basic"), "sensor"
        )
    return long_df


@job
def cross_correlation(spark: SparkSession, source: str, start=None, stop=None) -> DataFrame:
    """The sensor-field by station-pollutant slice of the matrix (CO left out).

    Only the wanted pairs are aggregated, not the full matrix.
    """
    data = correlation_set(spark, source, start, stop)
    return pair_correlations(data, ["sensor"], CROSS_ROWS, CROSS_COLUMNS)


@job
def qc_correlation_analysis(
    spark: SparkSession, source: str, start=None, stop=None, write: bool = True
) -> DataFrame:
    """The correlation matrix after blanking hourly values outside plausible ranges.

    Differences are taken before masking, so a masked electrode keeps its
    difference; each pair uses the hours where both of its values survive.
    """
    masked = mask_out_of_range(correlation_set(spark, source, start, stop), PLAUSIBLE_RANGES)
    long_df = correlation_long(masked, ["sensor"], CORRELATION_FIELDS)
    if write:
        long_df = long_df.persist(StorageLevel.MEMORY_AND_DISK)
        write_csv_per_key(
            matrix_wide(long_df, ["sensor"], CORRELATION_FIELDS), output_path(spark, "correlation", "qc"), "sensor"
        )
    return long_df


@job
def daily_residual_drift(spark: SparkSession, source: str, target: str = "ref_no2") -> DataFrame:
    """Daily mean and spread of station NO2 minus the NO2 electrode difference,
    with the change against the sensor's previous day with data."""
    data = calibration_set(spark, source, target)
    gap = F.col("target") - F.col("no2_w_a")
    daily = data.groupBy("sensor", F.to_date("hour").alias("day")).agg(
        F.count(F.lit(1)).alias("hours"),
        F.avg(gap).alias("mean"),
        F.stddev_pop(gap).alias("_sd"),
    )
    # One row per sensor and day: the window holds a sensor's days, not its readings.
    w = Window.partitionBy("sensor").orderBy("day")
    return daily.select(
        "sensor",
        "day",
        "hours",
        "mean",
        F.when(F.col("hours") >= 2, F.col("_sd")).alias("sd"),
        (F.col("mean") - F.lag("mean").over(w)).alias("change"),
    )


@job
def rolling_correlation(spark: SparkSession, source: str, days: int = 7, target: str = "ref_no2") -> DataFrame:
    """Trailing correlation of the NO2 electrode difference with station NO2 over
    the last ``days`` days, evaluated for each day with data.

    Every hourly row is copied to the ``days`` evaluation days whose window
    holds it (a fixed factor), then aggregated per sensor and day.
    """
    data = calibration_set(spark, source, target).select(
        "sensor", F.to_date("hour").alias("day"), "no2_w_a", "target"
    )
    spread = data.select(
        "sensor",
        F.explode(F.sequence(F.col("day"), F.date_add(F.col("day"), days - 1))).alias("eval_day"),
        "no2_w_a",
        "target",
    )
    agg = spread.groupBy("sensor", "eval_day").agg(
        F.count(F.lit(1)).alias("n"), pearson("no2_w_a", "target").alias("r")
    )
    have_rows = data.select("sensor", F.col("day").alias("eval_day")).distinct()
    return agg.join(have_rows, ["sensor", "eval_day"], "left_semi").select(
        "sensor", F.col("eval_day").alias("day"), "n", F.when(F.col("n") >= 2, F.col("r")).alias("r")
    )


@job
def sensor_drift_alerts(
    spark: SparkSession,
    source: str,
    target: str = "ref_no2",
    baseline_days: int = 7,
    z_threshold: float = 3.0,
    min_days: int = 3,
) -> DataFrame:
    """Sensors whose daily gap between station NO2 and the NO2 electrode
    difference has left its own baseline for several days in a row.

    See ``aircal.operators.drift.drift_alerts`` for the rule; one row per
    alert: ``sensor, first_day, last_day, days, direction, mean_shift, max_z``.
    """
    gaps = calibration_set(spark, source, target).select("sensor", "hour", (F.col("target") - F.col("no2_w_a")).alias("gap"))
    return drift_alerts(gaps, baseline_days, z_threshold, min_days)
