"""Ingest jobs: the clean sensor table, its quarantine, the current station
table and the hourly grids built on them.

Every job takes the Spark session and the folder holding the source tables.
Jobs that publish a table write it below the shared output folder and return
the computed DataFrame.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aircal.config import job, DATA_ORIGIN, output_path, utc
from aircal.fields import CHANNELS, LINEAR_FEATURES, POLLUTANTS, require_fields
from aircal.operators import clean as C
from aircal.operators.placement import station_at
from aircal.operators.resample import hourly_means
from aircal.plans.common import DATA_END, clean_readings, current_stations
from aircal.sources.sinks import write_by_day, write_table
from aircal.sources.tables import Tables


@job
def ingest_sensor_readings(spark: SparkSession, source: str, write: bool = True) -> DataFrame:
    """Clean sensor series: one row per known sensor and accepted sampling instant.

    Deliveries of one ``(sensor, ts)`` collapse into one row with the earliest
    arrival; NaN and -999 become NULL; instants before installation or after
    the earliest arrival are rejected. The clean table is written partitioned
    by day of ``ts`` and the rejected samples beside it; a rerun rewrites the
    same partitions with the same rows.
    """
    t = Tables(spark, source)
    samples = C.classify_samples(C.collapse_deliveries(t.sensor_readings(CHANNELS), CHANNELS), t.sensors())
    if not write:
        return samples.where(F.col("reason").isNull()).select("sensor", "ts", "received_at", *CHANNELS)
    # Computed once, then written twice and returned.
    samples = samples.persist(StorageLevel.MEMORY_AND_DISK)
    clean = samples.where(F.col("reason").isNull()).select("sensor", "ts", "received_at", *CHANNELS)
    write_by_day(clean, output_path(spark, "clean", "sensor_readings"), "ts")
    write_table(
        samples.where(F.col("reason").isNotNull()).select(
            "sensor",
            "ts",
            "reason",
            F.col("copies").cast("long").alias("copies"),
            F.col("received_at").alias("first_received"),
        ),
        output_path(spark, "clean", "sensor_quarantine"),
    )
    return clean


@job
def quarantine_sensor_readings(spark: SparkSession, source: str) -> DataFrame:
    """Delivered samples the clean ingest rejects, with the reason and copy count."""
    t = Tables(spark, source)
    return C.quarantined_sensor_readings(t.read("sensor_readings", ["sensor", "ts", "received_at"]), t.sensors())


@job
def ingest_station_readings(spark: SparkSession, source: str, write: bool = True) -> DataFrame:
    """Current station series: the latest publication of each station period."""
    cur = current_stations(spark, source, POLLUTANTS)
    if write:
        cur = cur.persist(StorageLevel.MEMORY_AND_DISK)
        write_table(cur, output_path(spark, "clean", "station_readings"), "period_min")
    return cur


@job
def hourly_station_series(spark: SparkSession, source: str, target: str = "ref_no2") -> DataFrame:
    """Hourly station values of one pollutant, NULL values dropped, negatives kept."""
    require_fields([target], POLLUTANTS, "pollutant")
    return C.hourly_station_targets(current_stations(spark, source, [target]), target)


@job
def hourly_sensor_means(spark: SparkSession, source: str, write: bool = True) -> DataFrame:
    """Clean readings brought to an hourly grid by the mean of each channel."""
    hours = hourly_means(clean_readings(spark, source, CHANNELS), ["sensor"], CHANNELS)
    hours = hours.select("sensor", "hour", F.col("n").cast("long").alias("n"), *CHANNELS)
    if write:
        hours = hours.persist(StorageLevel.MEMORY_AND_DISK)
        write_by_day(hours, output_path(spark, "hourly", "sensor_means"), "hour")
    return hours


@job
def scan_series(
    spark: SparkSession,
    source: str,
    sensors=None,
    fields=LINEAR_FEATURES,
    start=DATA_ORIGIN,
    stop=None,
) -> DataFrame:
    """Chosen channels of chosen sensors over ``[start, stop)`` as a wide series.

    An unknown field fails the job before any read. The time and sensor
    predicates sit directly on the scan, so parquet row groups outside the
    range are skipped.
    """
    fields = require_fields(fields, CHANNELS, "channel")
    stop = DATA_END if stop is None else stop
    t = Tables(spark, source)
    raw = t.sensor_readings(fields).where(
        (F.col("ts") >= F.lit(utc(start))) & (F.col("ts") < F.lit(utc(stop)))
    )
    if sensors is not None:
        raw = raw.where(F.col("sensor").isin(list(sensors)))
    return C.clean_sensor_readings(raw, t.sensors(), fields).select("sensor", "ts", *fields)


@job
def colocation_at_time(spark: SparkSession, source: str) -> DataFrame:
    """Station each sensor sat next to in each of its hours with readings."""
    hours = hourly_means(clean_readings(spark, source, []), ["sensor"], []).select("sensor", "hour")
    return station_at(hours, Tables(spark, source).colocations(), ["sensor"], "hour").select(
        "sensor", "hour", "station", "colocation_id"
    )
