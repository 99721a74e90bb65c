"""Clean ingest of the device feed and of the station publication feed.

Device feed: deliveries can repeat exactly, resends repeat a sample later,
some clocks reset and some samples predate their device's installation. A
sample is identified by ``(sensor, ts)``; its arrival is the earliest
``received_at``. Station feed: a period can be published several times; the
current value is the latest publication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aircal.config import broadcast_if_small
from aircal.fields import CHANNELS, POLLUTANTS
from aircal.functions.exprs import hour_of, missing_to_null, nan_to_null

REJECT_REASONS = ("unknown_sensor", "before_install", "future")

# Deliveries that one task collapses at most: its hash tables take some 100 MB.
DELIVERIES_PER_TASK = 100_000


def _tasks(spark: SparkSession, rows: int) -> int:
    """Tasks for ``rows`` deliveries: small tables use the cluster's cores, large ones more tasks."""
    return 1 + max(rows // DELIVERIES_PER_TASK, min(10 * rows // DELIVERIES_PER_TASK, spark.sparkContext.defaultParallelism - 1))


def collapse_deliveries(readings: DataFrame, channels=CHANNELS, rows: int | None = None) -> DataFrame:
    """One row per ``(sensor, ts)``: earliest arrival, copy count, channel values.

    Values come from the sample's earliest copy; NaN and -999 become NULL.
    Copies of one sample carry the same values. Should copies delivered at
    the same instant disagree, a present value wins over a missing one and
    the smaller over the larger; the rule looks at each channel alone, so
    every job picks the same value whichever channels it reads.

    One shuffle on sensor and hour feeds two hash aggregates with plain
    numeric buffers: per arrival instant, then per sample. The number of tasks
    follows ``rows``, the number of deliveries (counted if not given), so a
    task's memory doesn't grow with the table. As the samples of an hour stay
    in one task, a resampling that follows combines them before its shuffle.
    """
    c = list(channels)
    tasks = _tasks(readings.sparkSession, readings.count() if rows is None else rows)
    per_arrival = (
        readings.withColumn("_hour", hour_of("ts"))
        .repartition(tasks, "sensor", "_hour")
        .groupBy("sensor", "_hour", "ts", "received_at")
        .agg(F.count(F.lit(1)).alias("_n"), *[F.min(missing_to_null(F.col(x))).alias(x) for x in c])
    )
    samples = per_arrival.groupBy("sensor", "_hour", "ts").agg(
        F.min("received_at").alias("received_at"),
        F.sum("_n").alias("copies"),
        *[F.min_by(F.col(x), F.col("received_at")).alias(x) for x in c],
    )
    return samples.drop("_hour")


def classify_samples(samples: DataFrame, sensors: DataFrame) -> DataFrame:
    """Add ``reason``: NULL for a clean sample, else why the ingest rejects it.

    unknown_sensor: not in ``sensors``; before_install: ts < installed_at;
    future: ts later than the sample's earliest arrival.
    """
    dims = broadcast_if_small(sensors.select("sensor", "installed_at"))
    j = samples.join(dims, "sensor", "left")
    reason = (
        F.when(F.col("installed_at").isNull(), F.lit("unknown_sensor"))
        .when(F.col("ts") < F.col("installed_at"), F.lit("before_install"))
        .when(F.col("ts") > F.col("received_at"), F.lit("future"))
    )
    return j.withColumn("reason", reason).drop("installed_at")


def clean_sensor_readings(readings: DataFrame, sensors: DataFrame, channels=CHANNELS) -> DataFrame:
    """The clean sensor series: one row per known sensor and accepted instant."""
    c = list(channels)
    return (
        classify_samples(collapse_deliveries(readings, c), sensors)
        .where(F.col("reason").isNull())
        .select("sensor", "ts", "received_at", *c)
    )


def quarantined_sensor_readings(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Samples the clean ingest leaves out, with reason, copies and first arrival."""
    samples = collapse_deliveries(readings, [])
    return (
        classify_samples(samples, sensors)
        .where(F.col("reason").isNotNull())
        .select(
            "sensor",
            "ts",
            "reason",
            F.col("copies").cast("long").alias("copies"),
            F.col("received_at").alias("first_received"),
        )
    )


def current_station_readings(station_readings: DataFrame, pollutants=POLLUTANTS) -> DataFrame:
    """Latest publication of every ``(station, ts, period_min)``.

    ``revisions`` counts distinct publication instants minus one; exact
    repeats count once. NaN becomes NULL, negative values stay.
    """
    p = list(pollutants)
    vals = [nan_to_null(F.col(c)).alias(c) for c in p] + [F.col("status"), F.col("published_at")]
    agg = station_readings.groupBy("station", "ts", "period_min").agg(
        F.max_by(F.struct(*vals), F.col("published_at")).alias("_v"),
        F.count_distinct("published_at").alias("_n_pub"),
    )
    return agg.select(
        "station",
        "ts",
        F.col("period_min").cast("int").alias("period_min"),
        *[F.col(f"_v.{c}").alias(c) for c in p],
        F.col("_v.status").alias("status"),
        F.col("_v.published_at").alias("published_at"),
        (F.col("_n_pub") - 1).cast("int").alias("revisions"),
    )


def hourly_station_targets(current: DataFrame, target: str) -> DataFrame:
    """Hourly (period_min 60) station values of one pollutant, NULLs dropped."""
    return (
        current.where((F.col("period_min") == 60) & F.col(target).isNotNull())
        .select("station", F.col("ts").alias("hour"), F.col(target).alias("value"), "status")
    )
