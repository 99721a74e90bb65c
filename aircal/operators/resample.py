"""Resampling to regular time grids.

Means skip missing values per column and buckets with no reading are absent.
Aggregates are partial-then-final, so a hot sensor is combined map-side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aircal.functions.exprs import bucket_start, hour_of


def hourly_means(clean: DataFrame, keys, fields, ts: str = "ts", out: str = "hour", **more: Column) -> DataFrame:
    """Mean of each field per key and UTC hour, with ``n`` the reading count and the aggregates ``more``."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return clean.groupBy(*keys, hour_of(ts).alias(out)).agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(f).alias(f) for f in fields], *[a.alias(name) for name, a in more.items()]
    )


def bucket_means(
    df: DataFrame, keys, fields, width_min: int, origin: dt.datetime, ts: str = "ts", out: str = "bucket"
) -> DataFrame:
    """Mean of each field per key in tumbling buckets of ``width_min`` from ``origin``."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys, bucket_start(ts, width_min, origin).alias(out)).agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(f).alias(f) for f in fields]
    )


def minute_partials(df: DataFrame, keys, fields, origin: dt.datetime, ts: str = "ts") -> DataFrame:
    """Per-minute sums and counts, the one scan that every wider bucket rolls up from.

    Minutes are counted from ``origin``, which sits on a minute boundary, so
    each minute nests inside exactly one bucket of every whole-minute width.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    aggs = [F.count(F.lit(1)).alias("n")]
    for f in fields:
        aggs += [F.sum(f).alias(f"{f}__sum"), F.count(f).alias(f"{f}__cnt")]
    return df.groupBy(*keys, bucket_start(ts, 1, origin).alias("minute")).agg(*aggs)


def for_each_width(partials: DataFrame, widths, width_col: str = "width_min") -> DataFrame:
    """Repeat each partial row once per bucket width, as column ``width_col``.

    The widths are a short fixed list, expanded in place by ``explode`` (no
    join); the rollup that follows aggregates partially in the same stage, so
    only bucket rows are shuffled.
    """
    return partials.withColumn(width_col, F.explode(F.array(*[F.lit(int(w)) for w in widths])))


def rollup_partials(
    partials: DataFrame, keys, fields, width_col: str, origin: dt.datetime, out: str = "bucket"
) -> DataFrame:
    """Means per bucket of the width in ``width_col`` from per-minute partials.

    Sums and counts are added up first and divided once, so a bucket mean is
    the mean of its readings, never a mean of minute means.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    aggs = [F.sum("n").alias("n")]
    for f in fields:
        aggs.append((F.sum(f"{f}__sum") / F.sum(f"{f}__cnt")).alias(f))
    return partials.groupBy(width_col, *keys, bucket_start("minute", F.col(width_col), origin).alias(out)).agg(
        *aggs
    )
