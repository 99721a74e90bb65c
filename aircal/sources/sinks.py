"""Writers for result tables.

Tables are parquet folders, optionally partitioned. A rewrite replaces the
partitions it produces (dynamic partition overwrite), so rerunning a job on
the same input leaves the table unchanged. Each writer returns the table read
back, which also cuts the lineage of what follows.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_table(df: DataFrame, path: str, partition_by=None, mode: str = "overwrite", rebalance: bool = True) -> DataFrame:
    """Write ``df`` as parquet (partitioned by ``partition_by``) and read it back.

    Rows are gathered by partition value first, unless ``rebalance`` is off because the
    caller has dealt them out already: small tables of very many values then keep many tasks.

    The read uses the written schema (partition columns last, as stored), so
    an empty result reads back as an empty table and partition values keep
    their types instead of being guessed from folder names.
    """
    spark = df.sparkSession
    cols = [] if not partition_by else ([partition_by] if isinstance(partition_by, str) else list(partition_by))
    w = df.write.mode(mode)
    if cols:
        # Few files per partition value, while a large value is split over several tasks.
        df = df.hint("rebalance", *(F.col(c) for c in cols)) if rebalance else df
        w = df.write.mode(mode).partitionBy(*cols)
    w.parquet(path)
    stored = T.StructType([f for f in df.schema.fields if f.name not in cols] + [df.schema[c] for c in cols])
    return spark.read.schema(stored).parquet(path)


def write_by_day(df: DataFrame, path: str, ts_col: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` partitioned by the UTC date of ``ts_col`` (column ``day``)."""
    out = write_table(df.withColumn("day", F.to_date(F.col(ts_col))), path, "day", mode)
    return out.drop("day")


def write_csv_per_key(df: DataFrame, path: str, key: str) -> None:
    """Write one CSV file per value of ``key`` (a folder ``key=value`` each)."""
    (
        df.repartition(key)
        .write.mode("overwrite")
        .partitionBy(key)
        .option("header", True)
        .csv(path)
    )


def write_json_records(spark: SparkSession, records: list[dict], path: str, partition_by=None) -> DataFrame:
    """Write small run descriptions (configuration records) as a JSON table."""
    rows = [(json.dumps(r, sort_keys=True, default=str),) for r in records]
    df = spark.createDataFrame(rows, "config STRING")
    if partition_by:
        for k in partition_by:
            df = df.withColumn(k, F.get_json_object("config", f"$.{k}"))
        df.write.mode("overwrite").partitionBy(*partition_by).json(path)
    else:
        df.write.mode("overwrite").json(path)
    return spark.read.json(path)
