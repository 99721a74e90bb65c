"""Keyed, idempotent merge of delivery batches into the sample table.

The sample table holds every distinct ``(sensor, ts)`` ever delivered, with
the arrival time of its earliest copy, its channel values and ``reason``
(NULL for clean samples, otherwise why the ingest rejects it), partitioned by
the day of ``ts``. The clean sensor table is its ``reason IS NULL`` part.

Batches arrive in order of arrival time, so the first batch that holds a
key holds its earliest copy. Merging a batch therefore appends only keys the
table lacks; a later copy never replaces the earliest one, and replaying a
batch appends nothing. The lookup of existing keys lists and reads only the
folders of the ``ts`` days that the batch touches, not the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from aircal.fields import CHANNELS
from aircal.operators.clean import classify_samples, collapse_deliveries

SAMPLE_COLUMNS = ["sensor", "ts", "received_at", "copies", *CHANNELS, "reason"]
SAMPLE_SCHEMA = "sensor string, ts timestamp, received_at timestamp, copies bigint, " + ", ".join(f"{c} double" for c in CHANNELS) + ", reason string, day date"


def read_if_exists(spark: SparkSession, path: str):
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def deliveries_by_day(batch: DataFrame) -> dict:
    """Deliveries in ``batch`` for each day of ``ts`` (a text): one entry per day, however many arrived."""
    return dict(batch.groupBy(F.to_date("ts").cast("string")).count().collect())


def read_days(spark: SparkSession, path: str, days, schema: str, below: str = "") -> DataFrame | None:
    """The rows of ``days`` (texts) in a table partitioned by ``day``; None if it has none of them.

    ``below`` names a partition inside the days, such as ``/batch_id=3``, to read no other.
    """
    folders = f"{path}/day={{{','.join(sorted(d for d in days if d))}}}{below}"
    try:
        return spark.read.schema(schema).option("basePath", path).parquet(folders)
    except AnalysisException:
        return None


def new_samples(
    spark: SparkSession, table_path: str, batch: DataFrame, sensors: DataFrame, before: int | None = None, deliveries: dict | None = None
) -> DataFrame:
    """The batch's samples whose key the table does not hold yet, classified, with ``day``.

    With ``before``, only what batches of a smaller ``batch_id`` wrote counts as held.
    ``deliveries`` are those of ``deliveries_by_day``, counted if not given.
    """
    deliveries = deliveries_by_day(batch) if deliveries is None else deliveries
    samples = classify_samples(collapse_deliveries(batch, CHANNELS, sum(deliveries.values())), sensors).withColumn("day", F.to_date("ts"))
    schema = "sensor string, ts timestamp, day date" + (", batch_id bigint" if before is not None else "")
    known = read_days(spark, table_path, deliveries, schema)
    if known is None:
        return samples
    if before is not None:
        known = known.where(F.col("batch_id") < before)
    return samples.join(known.select("sensor", "ts", "day"), ["sensor", "ts", "day"], "left_anti")


def merge_batch(spark: SparkSession, table_path: str, batch: DataFrame, sensors: DataFrame) -> int:
    """Append the batch's new samples to the table; returns how many were added."""
    added = Observation()
    fresh = new_samples(spark, table_path, batch, sensors).select(*SAMPLE_COLUMNS, "day")
    fresh.observe(added, F.count(F.lit(1)).alias("rows")).write.mode("append").partitionBy("day").parquet(table_path)
    return added.get["rows"]


def clean_part(table: DataFrame) -> DataFrame:
    """The clean rows of a sample table, in the columns of the clean sensor table."""
    return table.where(F.col("reason").isNull()).select("sensor", "ts", "received_at", *CHANNELS)
