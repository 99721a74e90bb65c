"""Order-dependent operators on per-sensor series without whole-series windows.

A window partitioned by sensor alone puts a sensor's entire history into one
task, and one device may hold a large share of all rows. These operators
split each series into time buckets (hours for raw readings, days for hourly
data): ordinary windows run inside ``(series, bucket)``, and a small window
over one summary row per bucket carries what crosses a bucket edge (the last
instant and value before it, or the running count up to it).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"


def _with_bucket(df: DataFrame, ts: str, unit: str) -> DataFrame:
    return df.withColumn(BUCKET, F.date_trunc(unit, F.col(ts)))


def with_previous(df: DataFrame, keys, ts: str, values=(), unit: str = "hour") -> DataFrame:
    """Add ``prev_<ts>`` and ``prev_<value>``: the preceding row of the same series by ``ts``.

    ``ts`` must be unique within a series. The first row of a series gets NULLs.
    """
    keys = list(keys)
    values = list(values)
    d = _with_bucket(df, ts, unit)
    edge = d.groupBy(*keys, BUCKET).agg(
        F.max(ts).alias("_edge_ts"), *[F.max_by(F.col(v), F.col(ts)).alias(f"_edge_{v}") for v in values]
    )
    wb = Window.partitionBy(*keys).orderBy(BUCKET)
    edge = edge.select(
        *keys,
        BUCKET,
        F.lag("_edge_ts").over(wb).alias("_carry_ts"),
        *[F.lag(f"_edge_{v}").over(wb).alias(f"_carry_{v}") for v in values],
    )
    wr = Window.partitionBy(*keys, BUCKET).orderBy(ts)
    d = d.withColumn("_lag_ts", F.lag(ts).over(wr))
    for v in values:
        d = d.withColumn(f"_lag_{v}", F.lag(v).over(wr))
    d = d.join(edge, [*keys, BUCKET])
    first_in_bucket = F.col("_lag_ts").isNull()
    out = d.withColumn(f"prev_{ts}", F.when(first_in_bucket, F.col("_carry_ts")).otherwise(F.col("_lag_ts")))
    for v in values:
        out = out.withColumn(
            f"prev_{v}", F.when(first_in_bucket, F.col(f"_carry_{v}")).otherwise(F.col(f"_lag_{v}"))
        )
    drop = [BUCKET, "_lag_ts", "_carry_ts"] + [f"_lag_{v}" for v in values] + [f"_carry_{v}" for v in values]
    return out.drop(*drop)


def running_counts(df: DataFrame, keys, ts: str, flags: dict, unit: str = "hour") -> DataFrame:
    """Add one column per ``flags`` entry: how many rows of the series up to and
    including this one have that flag.

    Equivalent to ``sum(flag) over (partition by keys order by ts)``, computed
    per bucket plus the totals of all earlier buckets of the series. All flags
    share the same two windows.
    """
    keys = list(keys)
    d = _with_bucket(df, ts, unit)
    for name, flag in flags.items():
        flag = F.col(flag) if isinstance(flag, str) else flag
        d = d.withColumn(f"_f_{name}", flag.cast("long"))
    per = d.groupBy(*keys, BUCKET).agg(*[F.sum(f"_f_{n}").alias(f"_in_{n}") for n in flags])
    wb = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    per = per.select(
        *keys, BUCKET, *[F.coalesce(F.sum(f"_in_{n}").over(wb), F.lit(0)).alias(f"_before_{n}") for n in flags]
    )
    wr = Window.partitionBy(*keys, BUCKET).orderBy(ts).rowsBetween(Window.unboundedPreceding, 0)
    d = d.select("*", *[F.sum(f"_f_{n}").over(wr).alias(f"_within_{n}") for n in flags]).join(per, [*keys, BUCKET])
    d = d.withColumns({n: F.col(f"_before_{n}") + F.col(f"_within_{n}") for n in flags})
    return d.drop(BUCKET, *[f"_{p}_{n}" for n in flags for p in ("f", "within", "before")])


def running_count(df: DataFrame, keys, ts: str, flag, out: str, unit: str = "hour") -> DataFrame:
    """Add ``out``: how many rows of the series up to and including this one have ``flag``."""
    return running_counts(df, keys, ts, {out: flag}, unit)


def positions(df: DataFrame, keys, ts: str, unit: str = "day") -> DataFrame:
    """Add ``position`` (1-based rank by ``ts``) and ``series_rows`` (rows of the series)."""
    keys = list(keys)
    ranked = running_count(df, keys, ts, F.lit(True), "position", unit)
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("series_rows"))
    return ranked.join(sizes, keys)


def gaps(df: DataFrame, keys, ts: str, min_gap_minutes: float) -> DataFrame:
    """Silences longer than ``min_gap_minutes`` between consecutive samples."""
    keys = list(keys)
    p = with_previous(df.select(*keys, ts), keys, ts)
    minutes = (F.unix_micros(F.col(ts)) - F.unix_micros(F.col(f"prev_{ts}"))) / F.lit(60_000_000.0)
    return (
        p.where(F.col(f"prev_{ts}").isNotNull())
        .withColumn("minutes", minutes)
        .where(F.col("minutes") > F.lit(float(min_gap_minutes)))
        .select(*keys, F.col(f"prev_{ts}").alias("gap_start"), F.col(ts).alias("gap_end"), "minutes")
    )


def sessions(df: DataFrame, keys, ts: str, max_silence_minutes: float) -> DataFrame:
    """Online sessions: consecutive samples at most ``max_silence_minutes`` apart."""
    keys = list(keys)
    # Session numbering reads the previous instants in two branches; compute them once.
    p = with_previous(df.select(*keys, ts), keys, ts).persist(StorageLevel.MEMORY_AND_DISK)
    silence = F.lit(int(max_silence_minutes * 60_000_000))
    starts = F.col(f"prev_{ts}").isNull() | (
        (F.unix_micros(F.col(ts)) - F.unix_micros(F.col(f"prev_{ts}"))) > silence
    )
    numbered = running_count(p, keys, ts, starts, "_session")
    return numbered.groupBy(*keys, "_session").agg(
        F.min(ts).alias("session_start"), F.max(ts).alias("session_end"), F.count(F.lit(1)).alias("samples")
    ).drop("_session")


def constant_runs(df: DataFrame, keys, ts: str, values, min_length: int) -> DataFrame:
    """Maximal runs of one repeated non-NULL value over consecutive rows, per value column.

    ``df`` has one row per series instant with one column per watched value
    (NULL values included, as a NULL ends a run). Previous values and run
    numbers of all columns come from one pass of shared windows; only then are
    the columns stacked. Returns ``keys, field, run_start, run_end, value,
    length`` for runs of at least ``min_length`` rows.
    """
    keys = list(keys)
    values = list(values)
    # Run numbering reads the previous values in two branches; compute them once.
    p = with_previous(df.select(*keys, ts, *values), keys, ts, values).persist(StorageLevel.MEMORY_AND_DISK)
    changes = {
        f"_run_{v}": F.col(v).isNull() | F.col(f"prev_{v}").isNull() | (F.col(v) != F.col(f"prev_{v}"))
        for v in values
    }
    numbered = running_counts(p, keys, ts, changes)
    stacked = numbered.select(
        *keys,
        ts,
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(v).alias("field"), F.col(v).alias("value"), F.col(f"_run_{v}").alias("_run"))
                    for v in values
                ]
            )
        ),
    )
    runs = stacked.where(F.col("value").isNotNull()).groupBy(*keys, "field", "_run").agg(
        F.min(ts).alias("run_start"),
        F.max(ts).alias("run_end"),
        F.first("value").alias("value"),
        F.count(F.lit(1)).alias("length"),
    )
    return runs.where(F.col("length") >= min_length).drop("_run")
