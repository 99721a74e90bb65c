"""Building blocks of the calibration set: differences, missing-value and
outlier removal, and alignment of sensor and station series on time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aircal.fields import DIFFERENCE_GASES
from aircal.functions.exprs import any_of


def electrode_differences(df: DataFrame, gases=DIFFERENCE_GASES) -> DataFrame:
    """Add ``<gas>_w_a`` = working minus auxiliary electrode; raw columns stay."""
    return df.withColumns(
        {f"{g}_w_a": F.col(f"raw_adc_{g}_w") - F.col(f"raw_adc_{g}_a") for g in gases}
    )


def drop_missing(df: DataFrame, fields) -> DataFrame:
    """Drop rows with a NULL in any of ``fields``."""
    return df.dropna(how="any", subset=list(fields))


def series_stats(df: DataFrame, keys, fields) -> DataFrame:
    """Mean and population standard deviation of each field per series."""
    keys = list(keys)
    aggs = []
    for f in fields:
        aggs += [F.avg(f).alias(f"{f}__mean"), F.stddev_pop(f).alias(f"{f}__sd")]
    return df.groupBy(*keys).agg(*aggs)


def _outlier_condition(field: str, threshold: float) -> F.Column:
    sd = F.col(f"{field}__sd")
    far = (sd > 0) & (F.abs(F.col(field) - F.col(f"{field}__mean")) >= F.lit(threshold) * sd)
    return F.coalesce(far, F.lit(False))  # a missing value is no outlier


def remove_outliers(df: DataFrame, keys, fields, threshold: float = 3.0) -> DataFrame:
    """Drop a row when any field lies ``threshold`` or more population SDs from
    its series mean. Statistics are computed once per series; a constant field
    drops nothing.

    The statistics table has one row per series. Adaptive execution measures
    it at run time and broadcasts it when small, so the data side is not
    shuffled again; a fleet too large for that gets a shuffled join.
    """
    keys = list(keys)
    fields = list(fields)
    stats = series_stats(df, keys, fields)
    j = df.join(stats, keys)
    return j.where(~any_of(_outlier_condition(f, threshold) for f in fields)).select(*df.columns)


def outlier_rows(df: DataFrame, keys, fields, at: str, threshold: float = 3.0) -> DataFrame:
    """One row per (series, instant, field) that the outlier rule flags, with its z-score."""
    keys = list(keys)
    fields = list(fields)
    stats = series_stats(df, keys, fields)
    j = df.join(stats, keys)
    per_field = F.array(
        *[
            F.struct(
                F.lit(f).alias("field"),
                F.col(f).alias("value"),
                ((F.col(f) - F.col(f"{f}__mean")) / F.col(f"{f}__sd")).alias("z"),
                _outlier_condition(f, threshold).alias("flag"),
            )
            for f in fields
        ]
    )
    return (
        j.select(*keys, at, F.inline(per_field))
        .where(F.col("flag"))
        .drop("flag")
    )


def align_on_time(inputs: DataFrame, targets: DataFrame, on=("station", "hour")) -> DataFrame:
    """Keep instants present on both sides (an inner equi-join on station and time)."""
    return inputs.join(targets, list(on))
