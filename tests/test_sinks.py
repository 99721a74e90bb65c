"""Written tables read back with their own schema, empty ones included."""

import os
import tempfile
from aircal.sources.sinks import write_table


def test_empty_partitioned_table_reads_back_empty_with_its_schema(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "t")
    df = spark.createDataFrame([], "x double, experiment string, run string")
    back = write_table(df, path, ["experiment", "run"])
    assert back.count() == 0
    assert [(f.name, f.dataType.simpleString()) for f in back.schema.fields] == [
        ("x", "double"), ("experiment", "string"), ("run", "string")
    ]


def test_partition_values_keep_their_types(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "t")
    df = spark.createDataFrame([(1.5, "a", "007")], "x double, experiment string, run string")
    back = write_table(df, path, ["experiment", "run"]).collect()
    assert [tuple(r) for r in back] == [(1.5, "a", "007")]
