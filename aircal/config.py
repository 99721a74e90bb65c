"""Session settings, shared output folders and join-side sizing.

Jobs never pick a machine-local folder on their own. Written tables, saved
models and lineage checkpoints go below the shared folder the cluster names
in ``spark.checkpoint.dir`` (or ``aircal.output.dir`` when a caller wants a
different root).
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest dimension side (rows) that a job broadcasts after counting it.
BROADCAST_MAX_ROWS = 1_000_000

# What one task reads of a table's files at most.
SCAN_BYTES = 16 << 20

# Start of the data span all default ranges and bucket origins refer to.
DATA_ORIGIN = dt.datetime(2025, 6, 2, tzinfo=dt.timezone.utc)


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "aircal",
    checkpoint_dir: str | None = None,
    extra: dict | None = None,
    driver_memory: str = "12g",
) -> SparkSession:
    """Create or reuse a session with the settings every job assumes.

    UTC session time, adaptive execution with skew-join splitting and
    partition coalescing, Arrow transfer for pandas functions, and no web UI.
    """
    b = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    if checkpoint_dir:
        b = b.config("spark.checkpoint.dir", checkpoint_dir)
    for k, v in (extra or {}).items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the jobs rely on to an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    # A task that deals its rows out to many others holds all of them in memory.
    spark.conf.set("spark.sql.files.maxPartitionBytes", SCAN_BYTES)
    return spark


def job(fn):
    """Mark a job entry point: apply the session settings before building the plan."""

    @functools.wraps(fn)
    def run(spark: SparkSession, *args, **kwargs):
        prepare_session(spark)
        return fn(spark, *args, **kwargs)

    return run


def shared_root(spark: SparkSession) -> str:
    """Folder for written tables and models, on the storage the cluster shares.

    In order: ``aircal.output.dir``, ``spark.checkpoint.dir``, and the
    session's warehouse folder (where Spark keeps managed tables).
    """
    explicit = spark.conf.get("aircal.output.dir", None)
    if explicit:
        return explicit.rstrip("/")
    base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if base:
        return base.rstrip("/") + "/aircal"
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse.startswith("file:"):
        warehouse = warehouse[len("file:"):]
    return warehouse.rstrip("/") + "/aircal"


def output_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([shared_root(spark), *parts])


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only after counting that ``df`` holds at most ``max_rows``.

    The count stops after ``max_rows + 1`` rows. A larger side is returned
    unchanged, so the planner falls back to a shuffled join (with adaptive
    skew splitting) instead of shipping an unbounded table to every task.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def utc(value) -> dt.datetime:
    """Parse an ISO text or datetime into an aware UTC datetime."""
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
    text = str(value).strip().replace("Z", "+00:00")
    d = dt.datetime.fromisoformat(text)
    return d if d.tzinfo else d.replace(tzinfo=dt.timezone.utc)
