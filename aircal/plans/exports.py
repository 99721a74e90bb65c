"""Jobs over device CSV exports: parsed readings, time-span selection, the
per-file ingestion audit and the backfill of the clean sensor table."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aircal.config import broadcast_if_small, job, output_path, utc
from aircal.fields import CHANNELS, LINEAR_FEATURES
from aircal.operators import clean as C
from aircal.plans.common import clean_readings
from aircal.sources import exports as X
from aircal.sources.sinks import write_by_day, write_table
from aircal.sources.tables import Tables

DEFAULT_SPAN = (dt.datetime(2025, 6, 10, tzinfo=dt.timezone.utc), dt.datetime(2025, 6, 12, tzinfo=dt.timezone.utc))


def _classified(spark: SparkSession, source: str) -> DataFrame:
    return X.classify_lines(Tables(spark, source).export_lines())


@job
def read_sensor_csv(spark: SparkSession, source: str, write: bool = True) -> DataFrame:
    """Parse the raw export lines into ``(file, sensor, line_no, ts, field, value)`` readings.

    Malformed and unparsable lines are written to a quarantine table with
    their file, line number and reason. A missing input raises
    ``FileNotFoundError``.
    """
    classified = _classified(spark, source)
    if write:
        classified = classified.persist(StorageLevel.MEMORY_AND_DISK)
        write_table(X.quarantine_from_lines(classified), output_path(spark, "exports", "quarantine"))
    return X.readings_from_lines(classified)


def read_sensor_csv_files(spark: SparkSession, paths, time_format: str = X.DEFAULT_TIME_FORMAT) -> DataFrame:
    """The same parse for CSV files on storage (one or more paths or globs)."""
    return X.readings_from_lines(X.classify_lines(X.read_export_files(spark, paths), time_format))


def filter_timespan(readings: DataFrame, start, end) -> DataFrame:
    """Keep ``start < ts <= end``: the start instant excluded, the end included."""
    return readings.where((F.col("ts") > F.lit(utc(start))) & (F.col("ts") <= F.lit(utc(end))))


@job
def csv_span_filter(spark: SparkSession, source: str, start=DEFAULT_SPAN[0], end=DEFAULT_SPAN[1]) -> DataFrame:
    """Parsed export readings inside the half-open span ``(start, end]``."""
    return filter_timespan(X.readings_from_lines(_classified(spark, source)), start, end)


@job
def export_file_audit(spark: SparkSession, source: str) -> DataFrame:
    """Per export file: lines kept and lost at each cleaning rule."""
    return X.audit_from_lines(_classified(spark, source)).select(
        "file", "sensor", "lines", "ignored", "malformed", "duplicates", "unparsable", "sentinel", "kept"
    )


def export_samples(readings: DataFrame, channels=LINEAR_FEATURES) -> DataFrame:
    """Export readings as one row per ``(sensor, ts)`` with channel columns.

    Only fields that are sensor channels count (files of other layouts drop
    out). When several files hold one instant, the lexically smallest file wins.
    """
    channels = list(channels)
    rows = readings.where(F.col("field").isin(list(CHANNELS)))
    wide = rows.groupBy("file", "sensor", "line_no", "ts").pivot("field", channels).agg(F.first("value"))
    best = wide.groupBy("sensor", "ts").agg(F.min_by(F.struct(*channels), F.col("file")).alias("_v"))
    return best.select("sensor", "ts", *[F.col(f"_v.{c}").alias(c) for c in channels])


@job
def merge_exports_into_readings(spark: SparkSession, source: str, write: bool = True) -> DataFrame:
    """Clean feed rows plus export samples for instants the feed lacks.

    ``source`` tells where a row came from ('feed' or 'export'); exports have
    no arrival time. Only known sensors are kept. The merged table is written
    keyed by ``(sensor, ts)`` and partitioned by day.
    """
    channels = list(LINEAR_FEATURES)
    feed = clean_readings(spark, source, channels).select(
        "sensor", "ts", F.lit("feed").alias("source"), "received_at", *channels
    )
    exported = export_samples(X.readings_from_lines(_classified(spark, source)), channels)
    known = broadcast_if_small(Tables(spark, source).sensors(["sensor"]))
    extra = (
        exported.join(known, "sensor", "left_semi")
        .join(feed.select("sensor", "ts"), ["sensor", "ts"], "left_anti")
        .select("sensor", "ts", F.lit("export").alias("source"), F.lit(None).cast("timestamp").alias("received_at"), *channels)
    )
    merged = feed.unionByName(extra)
    if write:
        merged = merged.persist(StorageLevel.MEMORY_AND_DISK)
        write_by_day(merged, output_path(spark, "merged", "sensor_readings"), "ts")
    return merged


@job
def export_backfill_audit(spark: SparkSession, source: str) -> DataFrame:
    """Per sensor and day with export samples: what the CSV backfill adds.

    ``feed_samples`` counts the day's clean feed samples, ``export_samples``
    the distinct instants the exports hold for that known sensor,
    ``added`` those the feed lacks (the rows the backfill merge appends) and
    ``already_in_feed`` the rest.

    Only the sensor-days the exports touch are cleaned: raw deliveries are
    cut to those days before the copy collapse (all copies of a sample share
    its day), so the work follows the size of the exports, not of the feed.
    Feed and export keys then meet in one aggregate on ``(sensor, ts)``.
    """
    t = Tables(spark, source)
    known = broadcast_if_small(t.sensors(["sensor"]))
    readings = X.readings_from_lines(_classified(spark, source))
    exported = (
        readings.where(F.col("field").isin(list(CHANNELS)))
        .join(known, "sensor", "left_semi")
        .select("sensor", "ts")
        .distinct()
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    export_days = broadcast_if_small(exported.select("sensor", F.to_date("ts").alias("day")).distinct())
    raw = (
        t.sensor_readings([])
        .withColumn("day", F.to_date("ts"))
        .join(export_days, ["sensor", "day"], "left_semi")
        .drop("day")
    )
    feed = C.clean_sensor_readings(raw, t.sensors(), [])
    keys = feed.select("sensor", "ts", F.lit(1).alias("in_feed"), F.lit(0).alias("in_export")).unionByName(
        exported.select("sensor", "ts", F.lit(0).alias("in_feed"), F.lit(1).alias("in_export"))
    )
    per_sample = keys.groupBy("sensor", "ts").agg(F.max("in_feed").alias("f"), F.max("in_export").alias("x"))
    daily = per_sample.groupBy("sensor", F.to_date("ts").alias("day")).agg(
        F.sum("f").alias("feed_samples"),
        F.sum("x").alias("export_samples"),
        F.sum(F.col("x") * (1 - F.col("f"))).alias("added"),
    )
    return daily.where(F.col("export_samples") > 0).select(
        "sensor",
        "day",
        "feed_samples",
        "export_samples",
        "added",
        (F.col("export_samples") - F.col("added")).alias("already_in_feed"),
    )
