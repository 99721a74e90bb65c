"""How tables are dealt out to the tasks that read them."""

import tempfile

from pyspark.sql import functions as F

from aircal.config import SCAN_BYTES, prepare_session


def test_a_large_file_is_read_by_several_tasks(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    spark.range(0, 3 * SCAN_BYTES // 8, 1, 1).select(F.rand(1).alias("v")).write.option("parquet.block.size", 4 << 20).parquet(path)
    prepare_session(spark)
    spark.conf.set("spark.sql.files.minPartitionNum", 1)  # whatever the number of cores
    try:
        tasks = spark.read.parquet(path).select(F.spark_partition_id().alias("task")).distinct().count()
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
    assert tasks >= 3
