"""Live readings turned into calibrated values by saved models.

Every arriving sample is scored on its own channels with its sensor's saved linear model.
The models are loaded before the stream starts. Each micro-batch first adds its new samples
to the keyed sample table (see ``streaming.ingest``), which tells repeats and resends
from news however late they come, and then writes their estimates as a delta of its own.
Both deltas are replaced if the batch runs again, so a stop at any point loses and doubles
nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aircal.config import prepare_session, utc
from aircal.fields import LINEAR_FEATURES
from aircal.models.linear import predict_linear
from aircal.operators.merge import read_if_exists
from aircal.operators.prepare import drop_missing
from aircal.streaming.ingest import arrival_stream, merge_stream_batch, write_delta

ESTIMATE_COLUMNS = "sensor STRING, ts TIMESTAMP, received_at TIMESTAMP, estimate DOUBLE"


def score_samples(samples: DataFrame, models: DataFrame, since: dt.datetime) -> DataFrame:
    """``sensor, ts, received_at, estimate`` of clean samples from ``since`` on that have all
    model inputs and whose sensor has a model."""
    ready = drop_missing(samples.where(F.col("reason").isNull() & (F.col("ts") >= F.lit(utc(since)))), LINEAR_FEATURES)
    return predict_linear(ready, models, ["sensor"], LINEAR_FEATURES, "estimate").select("sensor", "ts", "received_at", "estimate")


def start_estimates(
    spark: SparkSession, landing_path: str, schema, sensors: DataFrame, models: DataFrame, root: str, since: dt.datetime,
    max_files_per_trigger: int = 1,
) -> StreamingQuery:
    """Score the files in ``landing_path``, oldest first, and stop when none is left.

    The sample table, the estimates and the stream's progress lie below ``root``; a later
    call with the same ``root`` goes on where this one ended.
    """
    prepare_session(spark)

    def process(batch: DataFrame, batch_id: int) -> None:
        fresh = merge_stream_batch(batch.sparkSession, f"{root}/samples", batch, sensors, batch_id)
        write_delta(score_samples(fresh, models, since).withColumn("day", F.to_date("ts")), f"{root}/estimates", batch_id, ["day"])

    return (
        arrival_stream(spark, landing_path, schema, max_files_per_trigger)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def estimates(spark: SparkSession, root: str) -> DataFrame:
    """The estimates written below ``root`` so far."""
    found = read_if_exists(spark, f"{root}/estimates")
    if found is None:
        return spark.createDataFrame([], ESTIMATE_COLUMNS)
    return found.select("sensor", "ts", "received_at", "estimate")
