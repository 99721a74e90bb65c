"""Daily arrival batches merged into the keyed sample table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aircal.config import job, output_path
from aircal.fields import CHANNELS, LINEAR_FEATURES
from aircal.operators.merge import clean_part, merge_batch
from aircal.sources.tables import Tables


def stage_by_arrival_day(spark: SparkSession, source: str, path: str) -> list:
    """Write the delivered rows partitioned by UTC day of arrival; return the days in order."""
    raw = Tables(spark, source).sensor_readings(CHANNELS).withColumn("arrival_day", F.to_date("received_at"))
    raw.hint("rebalance", "arrival_day").write.mode("overwrite").partitionBy("arrival_day").parquet(path)
    staged = spark.read.parquet(path)
    # One row per arrival day: the batch schedule, not the data.
    return sorted(r[0] for r in staged.select("arrival_day").distinct().collect())


def upsert_batches(spark: SparkSession, staged_path: str, days, table_path: str, sensors: DataFrame) -> list:
    """Merge each day's batch in day order; returns the rows added per batch."""
    staged = spark.read.parquet(staged_path)
    added = []
    for d in days:
        batch = staged.where(F.col("arrival_day") == F.lit(d)).drop("arrival_day")
        added.append(merge_batch(spark, table_path, batch, sensors))
    return added


@job
def upsert_sensor_batches(spark: SparkSession, source: str, table_path: str | None = None) -> DataFrame:
    """Merge daily arrival batches, in day order, into an initially empty keyed
    table; the end state equals one full clean ingest, and replaying a batch
    changes nothing."""
    run = uuid.uuid4().hex[:12]
    staged_path = output_path(spark, "upsert", run, "staged")
    table = table_path or output_path(spark, "upsert", run, "samples")
    days = stage_by_arrival_day(spark, source, staged_path)
    sensors = Tables(spark, source).sensors().persist()
    upsert_batches(spark, staged_path, days, table, sensors)
    sensors.unpersist()
    return clean_part(spark.read.parquet(table)).select("sensor", "ts", "received_at", *LINEAR_FEATURES)
