"""Per-series ordinary least squares from grouped sums.

MLlib fits one model per DataFrame. A fleet needs one model per sensor (or
per sensor and bucket width), so the fit is written as aggregates instead:
one pass computes each series' means, a second the centred cross-product
sums ``X'X`` and ``X'y``; only those small matrices (one row per series) go
to a pandas function that solves them. Prediction is a plain column
expression on the executors. Nothing per reading ever reaches the driver.

Centring before the products keeps the normal equations well conditioned;
the solve uses ``lstsq``, so collinear features get the minimum-norm
solution, as a least-squares library would.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _xtx_name(i: int, j: int) -> str:
    return f"_xx_{i}_{j}"


def _products(values, target) -> list[F.Column]:
    """Sums of all products of the given columns with each other and with ``target``."""
    sums = []
    for i, x in enumerate(values):
        sums += [F.sum(x * y).alias(_xtx_name(i, j)) for j, y in enumerate(values) if j >= i]
        sums.append(F.sum(x * target).alias(f"_xy_{i}"))
    return sums


def fit_linear(train: DataFrame, keys, features, target: str = "target", min_rows: int = 20) -> DataFrame:
    """Fit ``target = b0 + sum(b_i * feature_i)`` per series.

    Returns ``keys..., n_train, intercept, coef`` (``coef`` an array in
    feature order) for series with at least ``min_rows`` training rows. A
    feature that is constant over them has slope 0.
    """
    keys = list(keys)
    features = list(features)
    means = train.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_train"),
        *[F.avg(f).alias(f"_m_{i}") for i, f in enumerate(features)],
        F.avg(target).alias("_m_y"),
    ).where(F.col("n_train") >= min_rows)
    centred = train.join(means, keys).select(
        *keys,
        *[(F.col(f) - F.col(f"_m_{i}")).alias(f"_c_{i}") for i, f in enumerate(features)],
        (F.col(target) - F.col("_m_y")).alias("_c_y"),
    )
    sums = _products([F.col(f"_c_{i}") for i in range(len(features))], F.col("_c_y"))
    return solve(centred.groupBy(*keys).agg(*sums).join(means, keys), keys, len(features))


def fit_on_others(rows: DataFrame, key: str, features, target: str = "target", min_rows: int = 20) -> DataFrame:
    """For each series, one model fitted on the rows of all other series together.

    A least-squares fit needs only sums over its rows, and sums can be subtracted: those of
    the others are the fleet's less the series' own. So the rows are read once, whatever
    the number of series. Sums are taken around the fleet's means, which keeps the
    subtraction exact to many digits.
    """
    features = list(features)
    k = len(features)
    centre = rows.agg(*[F.avg(f).alias(f"_o_{i}") for i, f in enumerate(features)], F.avg(target).alias("_o_y"))
    values = [F.col(f) - F.col(f"_o_{i}") for i, f in enumerate(features)]
    y = F.col(target) - F.col("_o_y")
    own = (
        rows.crossJoin(F.broadcast(centre))  # one row
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n_train"), *[F.sum(x).alias(f"_s_{i}") for i, x in enumerate(values)], F.sum(y).alias("_s_y"), *_products(values, y))
    )
    sums = own.columns[1:]
    fleet = own.agg(*[F.sum(c).alias(f"_all{c}") for c in sums])
    others = own.crossJoin(F.broadcast(fleet.crossJoin(centre))).select(key, *[(F.col(f"_all{c}") - F.col(c)).alias(c) for c in sums], *centre.columns)
    n = F.col("n_train")
    shifted = {f"_m_{i}": F.col(f"_o_{i}") + F.col(f"_s_{i}") / n for i in [*range(k), "y"]}
    for i in range(k):
        shifted |= {_xtx_name(i, j): F.col(_xtx_name(i, j)) - F.col(f"_s_{i}") * F.col(f"_s_{j}") / n for j in range(i, k)}
        shifted[f"_xy_{i}"] = F.col(f"_xy_{i}") - F.col(f"_s_{i}") * F.col("_s_y") / n
    return solve(others.where(n >= max(1, min_rows)).withColumns(shifted), [key], k)


def solve(moments: DataFrame, keys, k: int) -> DataFrame:
    """Coefficients from the means and centred sums of products of ``k`` features."""
    keys = list(keys)
    key_fields = [f for f in moments.schema.fields if f.name in keys]
    out_schema = T.StructType(
        key_fields
        + [
            T.StructField("n_train", T.LongType()),
            T.StructField("intercept", T.DoubleType()),
            T.StructField("coef", T.ArrayType(T.DoubleType())),
        ]
    )

    def solved(batches):
        for pdf in batches:
            rows = []
            for _, r in pdf.iterrows():
                xtx = np.zeros((k, k))
                for i in range(k):
                    for j in range(i, k):
                        xtx[i, j] = xtx[j, i] = r[_xtx_name(i, j)]
                xty = np.array([r[f"_xy_{i}"] for i in range(k)])
                means_x = np.array([r[f"_m_{i}"] for i in range(k)])
                # What rounding leaves of a constant feature doesn't count.
                varies = np.diag(xtx) > 1e-20 * r["n_train"] * means_x**2
                # Scale to unit diagonal so the solve sees a correlation-like matrix.
                d = np.sqrt(np.where(varies, np.diag(xtx), 1.0))
                scaled = np.where(np.outer(varies, varies), xtx / np.outer(d, d), 0.0)
                beta_scaled, *_ = np.linalg.lstsq(scaled, np.where(varies, xty, 0.0) / d, rcond=1e-12)
                beta = beta_scaled / d
                intercept = float(r["_m_y"] - means_x @ beta)
                rows.append({**{kk: r[kk] for kk in keys}, "n_train": int(r["n_train"]),
                             "intercept": intercept, "coef": beta.tolist()})
            yield pd.DataFrame(rows, columns=[f.name for f in out_schema.fields])

    return moments.mapInPandas(solved, out_schema)


def predict_linear(df: DataFrame, models: DataFrame, keys, features, out: str = "prediction") -> DataFrame:
    """Apply per-series coefficients to ``df`` (inner join on ``keys``)."""
    keys = list(keys)
    m = models.select(*keys, "intercept", "coef")
    pred = F.col("intercept")
    for i, f in enumerate(features):
        pred = pred + F.col("coef")[i] * F.col(f)
    return df.join(m, keys).withColumn(out, pred).drop("intercept", "coef")


def coefficients_long(models: DataFrame, keys, features) -> DataFrame:
    """One row per series and term: 'intercept' and each feature by name."""
    keys = list(keys)
    terms = [F.struct(F.lit("intercept").alias("term"), F.col("intercept").alias("coef"))] + [
        F.struct(F.lit(f).alias("term"), F.col("coef")[i].alias("coef")) for i, f in enumerate(features)
    ]
    return models.select(*keys, "n_train", F.inline(F.array(*terms))).select(*keys, "term", "coef", "n_train")
