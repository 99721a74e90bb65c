"""Streaming hourly channel means that close each hour a fixed time after it ends.

A clean sample of hour ``h`` counts only if its earliest arrival is before
``h + close_after`` (seven hours by default: the hour plus six). The stream
advances by arrival time; once the greatest arrival seen passes
``h + close_after`` every counting sample of ``h`` has arrived, so the hour is
closed and its row is emitted, once. Samples of a closed hour that arrive
later are counted as ``late`` and never change the emitted means.

Each micro-batch (``foreachBatch``) writes deltas keyed by its ``batch_id``:
the new samples (see ``streaming.ingest``), the late counts, the rows of
hours it closes and its progress (greatest arrival so far). A delta depends
only on the batch and earlier deltas and overwrites its own partitions, so a
replayed batch changes nothing and a restarted query resumes from its
checkpoint without double counting. The result is independent of batching.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aircal.config import prepare_session
from aircal.fields import LINEAR_FEATURES
from aircal.operators.merge import SAMPLE_SCHEMA, read_if_exists
from aircal.streaming.ingest import arrival_stream, merge_stream_batch, write_delta

CLOSE_AFTER = dt.timedelta(hours=7)


@dataclass(frozen=True)
class HourlyPaths:
    samples: str
    late: str
    emitted: str
    progress: str
    checkpoint: str

    @staticmethod
    def under(root: str) -> "HourlyPaths":
        return HourlyPaths(f"{root}/samples", f"{root}/late", f"{root}/emitted", f"{root}/progress", f"{root}/checkpoint")


def _deadline(close_after: dt.timedelta) -> F.Column:
    return F.col("hour") + F.make_interval(secs=F.lit(close_after.total_seconds()))


def _hour_rows(samples: DataFrame, close_after: dt.timedelta, fields) -> DataFrame:
    """Counted clean samples aggregated per sensor and hour."""
    counted = (
        samples.where(F.col("reason").isNull())
        .withColumn("hour", F.date_trunc("hour", "ts"))
        .where(F.col("received_at") < _deadline(close_after))
    )
    return counted.groupBy("sensor", "hour").agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(f).alias(f) for f in fields]
    )


def _progress_before(spark: SparkSession, paths: HourlyPaths, batch_id: int):
    prog = read_if_exists(spark, paths.progress)
    if prog is None:
        return None
    return prog.where(F.col("batch_id") < F.lit(batch_id)).agg(F.max("max_received")).first()[0]


def process_hourly_batch(
    spark: SparkSession, paths: HourlyPaths, batch: DataFrame, sensors: DataFrame, batch_id: int,
    close_after: dt.timedelta = CLOSE_AFTER, fields=LINEAR_FEATURES,
) -> None:
    # One look at the batch finds both what each day got and how far arrivals have come.
    days = batch.groupBy(F.to_date("ts").cast("string")).agg(F.count(F.lit(1)), F.max("received_at")).collect()
    fresh = merge_stream_batch(spark, paths.samples, batch, sensors, batch_id, {day: n for day, n, _ in days})
    late = (
        fresh.where(F.col("reason").isNull())
        .withColumn("hour", F.date_trunc("hour", "ts"))
        .where(F.col("received_at") >= _deadline(close_after))
        .groupBy("sensor", "hour")
        .agg(F.count(F.lit(1)).alias("late"))
    )
    # Late counts and closed hours don't need each other.
    with ThreadPoolExecutor(1) as beside:
        counted = beside.submit(write_delta, late, paths.late, batch_id)
        _close_hours(spark, paths, batch_id, max((last for *_, last in days), default=None), close_after, fields)
        counted.result()


def _close_hours(spark: SparkSession, paths: HourlyPaths, batch_id: int, w_batch, close_after: dt.timedelta, fields) -> None:
    """Record how far arrivals have come and emit the hours that this closes."""
    w_prev = _progress_before(spark, paths, batch_id)
    w_new = max((x for x in (w_prev, w_batch) if x is not None), default=None)
    write_delta(spark.range(1, numPartitions=1).select(F.lit(w_new).cast("timestamp").alias("max_received")), paths.progress, batch_id)
    if w_new is not None and (w_prev is None or w_new > w_prev):
        lo = None if w_prev is None else w_prev - close_after
        hi = w_new - close_after
        samples = spark.read.schema(f"{SAMPLE_SCHEMA}, batch_id bigint").parquet(paths.samples).where(F.col("batch_id") <= F.lit(batch_id))
        samples = samples.where(F.col("day") <= F.lit(hi.date()))
        if lo is not None:
            samples = samples.where(F.col("day") >= F.lit(lo.date()))
        hours = _hour_rows(samples, close_after, fields).where(F.col("hour") <= F.lit(hi))
        if lo is not None:
            hours = hours.where(F.col("hour") > F.lit(lo))
        write_delta(hours, paths.emitted, batch_id)


def start_hourly_means(
    spark: SparkSession, landing_path: str, schema, sensors: DataFrame, paths: HourlyPaths,
    max_files_per_trigger: int = 1, close_after: dt.timedelta = CLOSE_AFTER,
) -> StreamingQuery:
    """Start the hourly stream over ``landing_path`` and process what is available now."""
    prepare_session(spark)
    stream = arrival_stream(spark, landing_path, schema, max_files_per_trigger)

    def process(batch_df: DataFrame, batch_id: int) -> None:
        process_hourly_batch(batch_df.sparkSession, paths, batch_df, sensors, batch_id, close_after)

    return (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def hourly_result(spark: SparkSession, paths: HourlyPaths, close_after: dt.timedelta = CLOSE_AFTER, fields=LINEAR_FEATURES) -> DataFrame:
    """Emitted hours plus the hours still open at the end of input, with late counts.

    Open hours are marked by ``open``. They are computed on read and never
    written, so an hour is emitted only once even if more input arrives later.
    """
    cols = ["sensor", "hour", "n", "open", *fields]
    emitted = read_if_exists(spark, paths.emitted)
    progress = read_if_exists(spark, paths.progress)
    samples = spark.read.parquet(paths.samples)
    w = progress.agg(F.max("max_received")).first()[0] if progress is not None else None
    open_hours = _hour_rows(samples, close_after, fields)
    if w is not None:
        open_hours = open_hours.where(F.col("hour") > F.lit(w - close_after))
    rows = open_hours.withColumn("open", F.lit(True)).select(*cols)
    if emitted is not None:
        rows = emitted.withColumn("open", F.lit(False)).select(*cols).unionByName(rows)
    late = read_if_exists(spark, paths.late)
    if late is None:
        return rows.select("sensor", "hour", "n", F.lit(0).cast("long").alias("late"), "open", *fields)
    totals = late.groupBy("sensor", "hour").agg(F.sum("late").alias("late"))
    return rows.join(totals, ["sensor", "hour"], "left").select(
        "sensor", "hour", F.col("n").cast("long").alias("n"),
        F.coalesce(F.col("late"), F.lit(0)).cast("long").alias("late"), "open", *fields,
    )
