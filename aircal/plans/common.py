"""Shared stages of the jobs: clean series, hourly grids and the aligned
calibration set, each a lazy DataFrame built from a data folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aircal.config import DATA_ORIGIN, utc
from aircal.fields import CHANNELS, LINEAR_FEATURES, POLLUTANTS
from aircal.operators import clean as C
from aircal.operators.placement import place
from aircal.operators.prepare import drop_missing, electrode_differences
from aircal.operators.resample import hourly_means
from aircal.sources.tables import Tables

DATA_END = DATA_ORIGIN + dt.timedelta(days=28)


def clean_readings(spark: SparkSession, source: str, channels=CHANNELS, start=None, stop=None) -> DataFrame:
    """Clean sensor series restricted to ``channels`` (the scan reads only those).

    ``start``/``stop`` bound ``ts`` right at the scan, so parquet skips row
    groups outside the range; all copies of a sample share its ``ts``, so the
    bound never splits a sample's deliveries.
    """
    t = Tables(spark, source)
    raw = t.sensor_readings(channels)
    if start is not None:
        raw = raw.where(F.col("ts") >= F.lit(utc(start)))
    if stop is not None:
        raw = raw.where(F.col("ts") < F.lit(utc(stop)))
    return C.clean_sensor_readings(raw, t.sensors(), channels)


def current_stations(spark: SparkSession, source: str, pollutants=POLLUTANTS) -> DataFrame:
    t = Tables(spark, source)
    return C.current_station_readings(t.station_readings(pollutants), pollutants)


def sensor_hours(
    spark: SparkSession, source: str, fields=LINEAR_FEATURES, complete: bool = True, start=None, stop=None
) -> DataFrame:
    """Hourly sensor means of ``fields`` for hours in ``[start, stop)``; with
    ``complete``, hours with a NULL field dropped.

    An hour starting at or after ``start`` holds only readings at or after the
    start of ``start``'s hour, and one before ``stop`` only readings before
    ``stop`` plus an hour, so those looser bounds go to the scan and the exact
    ones to the hours.
    """
    scan_start = None if start is None else utc(start).replace(minute=0, second=0, microsecond=0)
    scan_stop = None if stop is None else utc(stop) + dt.timedelta(hours=1)
    hours = hourly_means(clean_readings(spark, source, fields, scan_start, scan_stop), ["sensor"], fields)
    hours = hour_range_filter(hours, start, stop)
    return drop_missing(hours, fields) if complete else hours


def station_hours(spark: SparkSession, source: str, targets) -> DataFrame:
    """Current hourly station values of ``targets``, rows with a NULL target dropped."""
    cur = current_stations(spark, source, targets)
    return drop_missing(
        cur.where(F.col("period_min") == 60).select("station", F.col("ts").alias("hour"), *targets), targets
    )


def hour_range_filter(df: DataFrame, start, stop, col: str = "hour") -> DataFrame:
    """Keep ``start <= col < stop``; either bound may be None."""
    if start is not None:
        df = df.where(F.col(col) >= F.lit(utc(start)))
    if stop is not None:
        df = df.where(F.col(col) < F.lit(utc(stop)))
    return df


def calibration_set(
    spark: SparkSession,
    source: str,
    target: str = "ref_no2",
    start=None,
    stop=None,
    sensor_fields=LINEAR_FEATURES,
    station_fields=None,
) -> DataFrame:
    """Hourly sensor inputs aligned with the hourly target of the station each
    sensor sits at, with electrode differences added.

    Returns ``sensor, hour, station, <sensor_fields>, <differences>, target``
    (or the station fields by name when ``station_fields`` is given).
    """
    sensor_fields = list(sensor_fields)
    inputs = sensor_hours(spark, source, sensor_fields, start=start, stop=stop).drop("n")
    colocations = Tables(spark, source).colocations()
    placed = place(inputs, colocations, ["sensor"], "hour")
    if station_fields is None:
        targets = station_hours(spark, source, [target]).withColumnRenamed(target, "target")
        tcols = ["target"]
    else:
        targets = station_hours(spark, source, list(station_fields))
        tcols = list(station_fields)
    targets = hour_range_filter(targets, start, stop)
    aligned = placed.join(targets, ["station", "hour"])
    aligned = electrode_differences(aligned)
    diffs = [f"{g}_w_a" for g in ("no2", "no", "o3")]
    return aligned.select("sensor", "hour", "station", *sensor_fields, *diffs, *tcols)
