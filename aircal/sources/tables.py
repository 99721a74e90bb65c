"""Readers for the parquet tables of a data folder.

A data folder holds one parquet table per name: ``sensor_readings``,
``station_readings``, ``sensors``, ``stations``, ``colocations``,
``placement_log``, ``export_lines`` and ``run_configs``. Readers take the column list a job
needs so that the scan reads only those columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "sensor_readings",
    "station_readings",
    "sensors",
    "stations",
    "colocations",
    "placement_log",
    "export_lines",
    "run_configs",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns=None) -> DataFrame:
    """Read table ``name`` from ``root``; select ``columns`` right at the scan."""
    path = table_path(root, name)
    if "://" not in path and not os.path.exists(path):
        raise FileNotFoundError(path)
    df = spark.read.parquet(path)
    if columns is not None:
        df = df.select(*columns)
    return df


class Tables:
    """The tables of one data folder, read lazily with pruned columns."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def read(self, name: str, columns=None) -> DataFrame:
        return read_table(self.spark, self.root, name, columns)

    def sensor_readings(self, channels) -> DataFrame:
        return self.read("sensor_readings", ["sensor", "ts", "received_at", *channels])

    def station_readings(self, pollutants) -> DataFrame:
        return self.read(
            "station_readings", ["station", "ts", "period_min", *pollutants, "status", "published_at"]
        )

    def sensors(self, columns=("sensor", "installed_at")) -> DataFrame:
        return self.read("sensors", list(columns))

    def colocations(self) -> DataFrame:
        return self.read("colocations", ["colocation_id", "sensor", "station", "valid_from", "valid_to"])

    def placement_log(self) -> DataFrame:
        return self.read("placement_log", ["entry_id", "sensor", "station", "placed_at"])

    def export_lines(self) -> DataFrame:
        return self.read("export_lines", ["file", "line_no", "line"])

    def run_configs(self) -> DataFrame:
        return self.read("run_configs")
