"""Column expressions shared by the jobs. All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from aircal.fields import SENTINEL

MICROS_PER_MINUTE = 60_000_000


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_to_null(c) -> Column:
    """NaN and the -999 failed-read marker become NULL; every other value stays."""
    c = col(c)
    return F.when(F.isnan(c) | (c == F.lit(SENTINEL)), F.lit(None).cast("double")).otherwise(c)


def nan_to_null(c) -> Column:
    c = col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def round_half_even(c, digits: int) -> Column:
    """Round to ``digits`` decimals, ties to even, the way NumPy rounds floats.

    ``rint(x * 10**d) / 10**d`` reproduces ``numpy.round`` on doubles; Spark's
    ``bround`` works on the exact decimal value and differs at near-ties.
    """
    scale = float(10**digits)
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale)


def hour_of(ts) -> Column:
    """Start of the UTC hour holding ``ts`` (the session zone is UTC)."""
    return F.date_trunc("hour", col(ts))


def bucket_start(ts, width_min, origin: dt.datetime) -> Column:
    """Start of the tumbling bucket ``[start, start + width)`` holding ``ts``.

    Buckets count from ``origin``: start = origin + floor((ts - origin) / w) * w,
    computed on epoch microseconds so that widths that do not divide a day
    (50, 70, 110 minutes ...) line up with the origin rather than the epoch.
    ``width_min`` may be an int or a column.
    """
    origin_us = F.lit(int(origin.timestamp() * 1_000_000))
    width = F.lit(int(width_min)) if isinstance(width_min, int) else col(width_min)
    width_us = width.cast("long") * F.lit(MICROS_PER_MINUTE).cast("long")
    us = F.unix_micros(col(ts))
    return F.timestamp_micros(us - F.pmod(us - origin_us, width_us))


def exact_ceil_fraction(n, fraction: float) -> Column:
    """ceil(fraction * n) in exact decimal arithmetic (0.2 * 15 is 3, not 4)."""
    frac = F.lit(Decimal(repr(float(fraction)))).cast("decimal(20,10)")
    return F.ceil(col(n).cast("decimal(20,0)") * frac).cast("long")


def pearson_from_moments(sxy, sxx, syy) -> Column:
    """Pearson r from centred sums; NULL when either side is constant or n < 2."""
    sxy, sxx, syy = col(sxy), col(sxx), col(syy)
    return F.when((sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))


def pearson(x, y) -> Column:
    """Aggregate Pearson correlation over rows where both values are present.

    Built from ``regr_*`` aggregates, which skip a row when either side is NULL
    and, unlike ``corr`` under ANSI mode, do not fail on a constant column.
    """
    x, y = col(x), col(y)
    return pearson_from_moments(F.regr_sxy(y, x), F.regr_sxx(y, x), F.regr_syy(y, x))


def any_of(conditions) -> Column:
    conditions = list(conditions)
    out = F.lit(False)
    for c in conditions:
        out = out | c
    return out


def all_of(conditions) -> Column:
    out = F.lit(True)
    for c in conditions:
        out = out & c
    return out
