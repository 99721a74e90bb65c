"""The stored hourly table, kept current from daily arrival batches.

Each batch, one UTC day of arrivals, adds its new samples to the stored clean table. The
hours that gained one are then computed anew from that table and written as the batch's own
delta; the current row of an hour is that of its latest delta. Nothing else is read or
rewritten, so the work of a day follows what arrived on it, not the length of the history.
A batch whose delta is there is done; one that was interrupted replaces its own parts.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from aircal.config import job, output_path
from aircal.fields import LINEAR_FEATURES
from aircal.operators.merge import SAMPLE_SCHEMA, deliveries_by_day, read_days
from aircal.operators.resample import hourly_means
from aircal.plans.batches import stage_by_arrival_day
from aircal.sources.tables import Tables
from aircal.streaming.ingest import merge_stream_batch, write_delta

FIRST_DAY = dt.date(1970, 1, 1)


def refresh_hours(spark: SparkSession, root: str, batch: DataFrame, sensors: DataFrame, day: dt.date, fields=LINEAR_FEATURES, deliveries: dict | None = None) -> bool:
    """Merge the arrivals of ``day`` into the store below ``root`` and renew the hours they touch.

    Returns whether anything was written. Days must come in order; one that was merged
    before changes nothing. ``deliveries`` are those of ``deliveries_by_day``, counted if not given.
    """
    number = (day - FIRST_DAY).days
    if _delta_exists(spark, root, number):
        return False
    deliveries = deliveries_by_day(batch) if deliveries is None else deliveries
    merge_stream_batch(spark, f"{root}/samples", batch, sensors, number, deliveries)
    stored = read_days(spark, f"{root}/samples", deliveries, f"{SAMPLE_SCHEMA}, batch_id bigint")
    if stored is None:
        return False
    stored = stored.where((F.col("batch_id") <= number) & F.col("reason").isNull())
    # An hour gained a sample on this day if its latest one came with this batch.
    hours = hourly_means(stored, ["sensor"], fields, latest=F.max("batch_id"))
    write_delta(hours.where(F.col("latest") == number).drop("latest").hint("rebalance"), f"{root}/hours", number)
    return _delta_exists(spark, root, number)


def _delta_exists(spark: SparkSession, root: str, number: int) -> bool:
    """Whether the batch ``number`` has written hours; only its folder is looked up."""
    try:
        return bool(spark.read.schema("sensor string").parquet(f"{root}/hours/batch_id={number}").inputFiles())
    except AnalysisException:
        return False


def current_hours(spark: SparkSession, root: str, fields=LINEAR_FEATURES) -> DataFrame:
    """One row per sensor and hour, with the day ``updated_on`` on which it last gained a sample."""
    columns = ["n", *fields]
    latest = (
        spark.read.parquet(f"{root}/hours")
        .groupBy("sensor", "hour")
        .agg(F.max("batch_id").alias("batch"), F.max_by(F.struct(*columns), "batch_id").alias("v"))
    )
    return latest.select("sensor", "hour", F.date_from_unix_date(F.col("batch").cast("int")).alias("updated_on"), *(F.col(f"v.{c}").alias(c) for c in columns))


@job
def refresh_hourly_store(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """Bring the stored clean and hourly tables up to date, one day of arrivals after the other."""
    root = root or output_path(spark, "hourly_store", uuid.uuid4().hex[:12])
    arrivals = f"{root}/arrivals"
    days = stage_by_arrival_day(spark, source, arrivals)
    staged, sensors = spark.read.parquet(arrivals), Tables(spark, source).sensors().persist()
    deliveries = defaultdict(dict)  # a few numbers per day of arrival
    for day, of, count in staged.groupBy("arrival_day", F.to_date("ts").cast("string")).count().collect():
        deliveries[day][of] = count
    for day in days:
        refresh_hours(spark, root, staged.where(F.col("arrival_day") == F.lit(day)).drop("arrival_day"), sensors, day, deliveries=deliveries[day])
    sensors.unpersist()
    return current_hours(spark, root)
