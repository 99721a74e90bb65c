"""Exact k-nearest-neighbour regression per series, in bounded blocks.

For each query row the prediction is the mean target of the ``k`` training
rows of the same series with the smallest Euclidean distance over the
(unscaled) features; ties at the boundary go to the earlier training row.

Rows that lie close together form blocks: each side is cut into cells along the two features
of a series that vary most, and by month. A block's least and greatest values bound every
distance to it from both sides. If enough training rows are sure to lie within some distance
of a query block, training blocks further away than that can't hold a neighbour and are
skipped; the answer stays exact.

Every remaining pair of blocks is one cogroup task that computes distances with NumPy, a
bounded number at a time, and keeps each query row's local top ``k``. The global top ``k`` is
contained in the union of these, so a final small window over those candidates finds it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fresh(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(c).alias(c) for c in df.columns])


DISTANCES = 1_000_000  # held at once in a task


def _blocked(df: DataFrame, scales: DataFrame, keys, features, order: str, unit: str, name: str) -> DataFrame:
    """Add the block of each row: its month and its cells along the features that vary most."""
    cells = [
        F.when(F.col(f"_sd_{i}") >= F.greatest(F.col("_second"), F.lit(1e-300)), F.rint((F.col(f) - F.col(f"_mean_{i}")) / (2 * F.col(f"_sd_{i}")))).otherwise(0.0)
        for i, f in enumerate(features)
    ]
    return df.join(scales, keys).withColumn(name, F.xxhash64(F.date_trunc(unit, F.col(order)), *cells)).select(*df.columns, name)


def _boxes(rows: DataFrame, keys, features, block: str) -> DataFrame:
    bounds = [F.array(*(bound(f) for f in features)).alias(f"{block}_{name}") for name, bound in (("low", F.min), ("high", F.max))]
    return rows.groupBy(*keys, block).agg(F.count(F.lit(1)).alias(f"{block}_n"), *bounds)


def near_blocks(query: DataFrame, train: DataFrame, keys, features, k: int) -> DataFrame:
    """Pairs ``keys..., _qb, _tb`` of query and training blocks that may hold neighbours.

    Only one row per block is joined and ordered, never rows of a series.
    """
    pairs = _boxes(query, keys, features, "_qb").join(_boxes(train, keys, features, "_tb"), keys)

    def squared(gap) -> F.Column:
        gaps = [gap(*(F.col(c)[i] for c in ("_qb_low", "_qb_high", "_tb_low", "_tb_high"))) for i in range(len(features))]
        return sum((g * g for g in gaps[1:]), gaps[0] * gaps[0])

    pairs = pairs.select(
        *keys, "_qb", "_tb", "_tb_n",
        squared(lambda q0, q1, t0, t1: F.greatest(t0 - q1, q0 - t1, F.lit(0.0))).alias("_near"),
        squared(lambda q0, q1, t0, t1: F.greatest(t1 - q0, q1 - t0)).alias("_far"),
    )
    blocks = Window.partitionBy(*keys, "_qb")
    counted = pairs.withColumn("_within", F.sum("_tb_n").over(blocks.orderBy("_far")))
    reach = F.min(F.when(F.col("_within") >= k, F.col("_far"))).over(blocks)
    # Rounding must not part rows at exactly the same distance.
    kept = counted.withColumn("_reach", reach).where(F.col("_reach").isNull() | (F.col("_near") <= F.col("_reach") * (1 + 1e-9)))
    return kept.select(*keys, "_qb", "_tb")


def knn_predict(
    train: DataFrame,
    query: DataFrame,
    keys,
    features,
    target: str = "target",
    order: str = "hour",
    k: int = 5,
    block_unit: str = "month",
    out: str = "prediction",
) -> DataFrame:
    """Return ``keys..., order, out`` for every query row whose series has training rows."""
    keys = list(keys)
    features = list(features)
    scales = train.groupBy(*keys).agg(*(a for i, f in enumerate(features) for a in (F.avg(f).alias(f"_mean_{i}"), F.stddev_pop(f).alias(f"_sd_{i}"))))
    spreads = F.sort_array(F.array(*(f"_sd_{i}" for i in range(len(features)))), asc=False)
    scales = scales.withColumn("_second", spreads[min(1, len(features) - 1)])
    tr = _blocked(train.select(*keys, order, *features, target), scales, keys, features, order, block_unit, "_tb")
    qu = _blocked(query.select(*keys, order, *features), scales, keys, features, order, block_unit, "_qb")
    grid = near_blocks(qu, tr, keys, features, k)
    # Fresh column identities on each side: both sides descend from one plan.
    left = _fresh(qu.join(grid, [*keys, "_qb"]))
    right = _fresh(tr.join(grid, [*keys, "_tb"]))

    key_fields = [f for f in query.schema.fields if f.name in keys]
    order_type = query.schema[order].dataType
    cand_schema = T.StructType(
        key_fields
        + [
            T.StructField(order, order_type),
            T.StructField("_dist", T.DoubleType()),
            T.StructField("_train_order", order_type),
            T.StructField("_train_target", T.DoubleType()),
        ]
    )
    cols = [f.name for f in cand_schema.fields]

    def local_top_k(q: pd.DataFrame, t: pd.DataFrame) -> pd.DataFrame:
        if q.empty or t.empty:
            return pd.DataFrame(columns=cols)
        t = t.sort_values(order, kind="stable")
        qx = q[features].to_numpy(dtype=float)
        tx = t[features].to_numpy(dtype=float)
        kk = min(k, tx.shape[0])
        best, squares = [], []
        for part in np.array_split(qx, 1 + qx.shape[0] * tx.shape[0] // DISTANCES):
            d2 = ((part[:, None, :] - tx[None, :, :]) ** 2).sum(axis=2)
            # Stable sort on distance keeps the earlier training row first among equals.
            best.append(np.argsort(d2, axis=1, kind="stable")[:, :kk])
            squares.append(np.take_along_axis(d2, best[-1], axis=1))
        idx = np.concatenate(best)
        flat = idx.ravel()
        res = pd.DataFrame({c: np.repeat(q[c].to_numpy(), kk) for c in keys + [order]})
        res["_dist"] = np.sqrt(np.concatenate(squares).ravel())
        res["_train_order"] = t[order].to_numpy()[flat]
        res["_train_target"] = t[target].to_numpy(dtype=float)[flat]
        return res[cols]

    cand = (
        left.groupBy(*keys, "_qb", "_tb")
        .cogroup(right.groupBy(*keys, "_qb", "_tb"))
        .applyInPandas(local_top_k, cand_schema)
    )
    w = Window.partitionBy(*keys, order).orderBy("_dist", "_train_order")
    best = cand.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k)
    return best.groupBy(*keys, order).agg(F.avg("_train_target").alias(out))
