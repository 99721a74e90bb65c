"""Structured Streaming ingest of the device feed.

Deliveries are read as a file stream in arrival order and merged, micro-batch
by micro-batch, into a keyed sample table with ``foreachBatch``. Each batch
writes a delta partitioned by ``(day, batch_id)``: the samples whose
``(sensor, ts)`` no earlier batch holds, classified by the ingest rules.
Deduplication therefore has no time limit, and a later copy never replaces
the earliest one.

Exactly once: a delta depends only on the batch and on the deltas of
earlier batches, and it overwrites its own ``batch_id`` partitions (dynamic
partition overwrite). A batch replayed after a failure rewrites the same
rows, and the checkpoint makes a restarted query resume after the last
committed batch, so nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aircal.config import prepare_session
from aircal.fields import CHANNELS
from aircal.operators.merge import SAMPLE_COLUMNS, SAMPLE_SCHEMA, deliveries_by_day, new_samples, read_days


def write_delta(df: DataFrame, path: str, batch_id: int, partition_by=()) -> None:
    """Write ``df`` as the delta of ``batch_id``, replacing an earlier attempt of the same batch."""
    (
        df.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
        .write.mode("overwrite")
        .partitionBy(*partition_by, "batch_id")
        .parquet(path)
    )


def merge_stream_batch(
    spark: SparkSession, table_path: str, batch: DataFrame, sensors: DataFrame, batch_id: int, deliveries: dict | None = None
) -> DataFrame:
    """Write the batch's new samples as its delta, few files a day; return them, read from there.

    They are found once: a cached result would be dropped by the write, as finding them
    reads the same table.
    """
    deliveries = deliveries_by_day(batch) if deliveries is None else deliveries
    fresh = new_samples(spark, table_path, batch, sensors, batch_id, deliveries).select(*SAMPLE_COLUMNS, "day")
    write_delta(fresh.hint("rebalance", "day"), table_path, batch_id, ["day"])
    schema = f"{SAMPLE_SCHEMA}, batch_id bigint"
    written = read_days(spark, table_path, deliveries, schema, f"/batch_id={int(batch_id)}")
    return spark.createDataFrame([], schema) if written is None else written


def arrival_stream(spark: SparkSession, landing_path: str, schema, max_files_per_trigger: int) -> DataFrame:
    """The parquet files below ``landing_path`` as a stream, oldest first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(landing_path)
    )


def start_sensor_ingest(
    spark: SparkSession,
    landing_path: str,
    schema,
    sensors: DataFrame,
    table_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int = 1,
) -> StreamingQuery:
    """Start the ingest over the files in ``landing_path`` (oldest first) and
    process what is available now, in micro-batches of ``max_files_per_trigger`` files."""
    prepare_session(spark)
    stream = arrival_stream(spark, landing_path, schema, max_files_per_trigger)

    def process(batch_df: DataFrame, batch_id: int) -> None:
        merge_stream_batch(batch_df.sparkSession, table_path, batch_df, sensors, batch_id)

    return (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )


def clean_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The clean rows of the streamed sample table."""
    t = spark.read.parquet(table_path)
    return t.where(F.col("reason").isNull()).select("sensor", "ts", "received_at", *CHANNELS)
