"""Device CSV exports: raw lines to readings.

Memory-card exports are ``;``-separated text files with a ``datetime`` column
first and a header line naming the fields. The rules, in order:

1. Trailing white space (including a CR of CRLF endings) is stripped from
   every line; line 1 of a file is its header.
2. Empty lines, ``#`` comment lines and repeats of the header are ignored.
3. A line whose cell count differs from the header is malformed.
4. Among lines of one file with the same datetime text, only the first
   (lowest line number) is kept; later ones are duplicates.
5. The datetime text is parsed as ``dd.MM.yyyy HH:mm`` in UTC; an empty or
   unparsable text makes the line unparsable.
6. A line with any value cell equal to -999 is dropped (sentinel).
7. Empty and ``nan`` cells become NULL.

So two duplicates whose first copy holds -999 both disappear, and two
spellings of one instant both stay. The same rules back the parsed
readings, the quarantine and the per-file audit.
"""

from __future__ import annotations

import glob

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DEFAULT_TIME_FORMAT = "dd.MM.yyyy HH:mm"

STATUSES = ("header", "ignored", "malformed", "duplicate", "unparsable", "sentinel", "kept")


def read_export_files(spark: SparkSession, paths) -> DataFrame:
    """Read CSV export files into ``(file, line_no, line)`` rows.

    Large files are read in splits by several tasks. A line's number is its place in its
    split plus the lines of the file's earlier splits, of which only the counts are summed.
    A missing path raises ``FileNotFoundError``.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    for p in paths:
        if "://" not in p and not glob.glob(p):
            raise FileNotFoundError(p)
    lines = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("id"),
        F.col("value").alias("line"),
    )
    counts = lines.groupBy("file", "split").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = counts.select("file", "split", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return lines.join(splits, ["file", "split"]).select("file", (F.col("before") + F.col("id") - F.col("first") + 1).alias("line_no"), "line")


def sensor_of_file(file_col) -> F.Column:
    """Sensor name: the folder holding the file (``.../<sensor>/<name>.csv``)."""
    return F.regexp_extract(file_col, r"([^/]+)/[^/]+$", 1)


def classify_lines(lines: DataFrame, time_format: str = DEFAULT_TIME_FORMAT) -> DataFrame:
    """Give every export line a ``status`` (one of ``STATUSES``) and its parsed parts.

    Returns ``file, sensor, line_no, status, ts, fields, cells`` where
    ``fields`` are the header's value fields and ``cells`` the line's value
    cells (as text).
    """
    text = F.regexp_replace(F.col("line"), r"\s+$", "")
    l = lines.select("file", "line_no", text.alias("text"))
    headers = l.where(F.col("line_no") == 1).select(
        "file", F.col("text").alias("header"), F.split(F.col("text"), ";", -1).alias("header_cells")
    )
    l = l.join(headers, "file", "left")
    cells = F.split(F.col("text"), ";", -1)
    l = l.withColumn("_cells", cells)
    ignored = (F.col("text") == "") | F.col("text").startswith("#") | (F.col("text") == F.col("header"))
    malformed = F.size("_cells") != F.size("header_cells")
    pre = (
        F.when(F.col("line_no") == 1, F.lit("header"))
        .when(ignored, F.lit("ignored"))
        .when(malformed, F.lit("malformed"))
    )
    l = l.withColumn("_pre", pre).withColumn("dt_text", F.col("_cells")[0])
    first_of_text = F.min("line_no").over(Window.partitionBy("file", "dt_text", F.col("_pre").isNull()))
    ts = F.try_to_timestamp(F.col("dt_text"), F.lit(time_format))
    values = F.slice(F.col("_cells"), 2, F.greatest(F.size("_cells") - 1, F.lit(0)))
    sentinel = F.exists(values, lambda v: v.try_cast("double") == F.lit(-999.0))
    status = (
        F.when(F.col("_pre").isNotNull(), F.col("_pre"))
        .when(F.col("line_no") != first_of_text, F.lit("duplicate"))
        .when((F.col("dt_text") == "") | ts.isNull(), F.lit("unparsable"))
        .when(sentinel, F.lit("sentinel"))
        .otherwise(F.lit("kept"))
    )
    return l.select(
        "file",
        sensor_of_file(F.col("file")).alias("sensor"),
        "line_no",
        status.alias("status"),
        F.when(status == "kept", ts).alias("ts"),
        F.slice(F.col("header_cells"), 2, F.greatest(F.size("header_cells") - 1, F.lit(0))).alias("fields"),
        values.alias("cells"),
    )


def cell_value(cell) -> F.Column:
    """A value cell as a double: empty, ``nan`` and non-numeric text become NULL."""
    v = cell.try_cast("double")
    return F.when((F.lower(F.trim(cell)) == "nan") | F.isnan(v), F.lit(None).cast("double")).otherwise(v)


def readings_from_lines(classified: DataFrame) -> DataFrame:
    """One row per kept line and header field: ``file, sensor, line_no, ts, field, value``."""
    kept = classified.where(F.col("status") == "kept")
    pairs = F.arrays_zip(F.col("fields").alias("field"), F.col("cells").alias("cell"))
    return kept.select("file", "sensor", "line_no", "ts", F.inline(pairs)).select(
        "file", "sensor", "line_no", "ts", "field", cell_value(F.col("cell")).alias("value")
    )


def quarantine_from_lines(classified: DataFrame) -> DataFrame:
    """Malformed and unparsable lines with file, line number and reason."""
    return classified.where(F.col("status").isin("malformed", "unparsable")).select(
        "file", "line_no", F.col("status").alias("reason")
    )


def audit_from_lines(classified: DataFrame) -> DataFrame:
    """Per file: all lines and the count of each cleaning outcome."""
    counts = [
        F.sum((F.col("status") == s).cast("long")).cast("long").alias(name)
        for s, name in [
            ("ignored", "ignored"),
            ("malformed", "malformed"),
            ("duplicate", "duplicates"),
            ("unparsable", "unparsable"),
            ("sentinel", "sentinel"),
            ("kept", "kept"),
        ]
    ]
    return classified.groupBy("file", "sensor").agg(F.count(F.lit(1)).alias("lines"), *counts)
