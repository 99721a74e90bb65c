"""Where each sensor sat: interval lookups against the colocation table.

A placement is valid on ``[valid_from, valid_to)``, open while ``valid_to``
is NULL. Some sensors moved once and a few placements were entered twice,
so intervals of one sensor may overlap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aircal.config import broadcast_if_small


def _covers(instant) -> F.Column:
    return (F.col("valid_from") <= instant) & (F.col("valid_to").isNull() | (instant < F.col("valid_to")))


def placement_segments(colocations: DataFrame) -> DataFrame:
    """Each sensor's timeline cut at every placement boundary, one station per piece.

    Returns ``sensor, seg_start, seg_end, station, colocation_id`` for the
    pieces ``[seg_start, seg_end)`` (``seg_end`` NULL when open) that exactly
    one station covers, with the smallest covering id. The set of covering
    placements is constant between consecutive boundaries, so testing the
    piece's start decides it for every instant inside. Built from the
    colocation table alone; the window holds one sensor's boundaries.
    """
    bounds = (
        colocations.select("sensor", F.col("valid_from").alias("seg_start"))
        .unionByName(colocations.where(F.col("valid_to").isNotNull()).select("sensor", F.col("valid_to").alias("seg_start")))
        .distinct()
    )
    pieces = bounds.withColumn("seg_end", F.lead("seg_start").over(Window.partitionBy("sensor").orderBy("seg_start")))
    cover = colocations.select(
        F.col("sensor").alias("_p_sensor"), "station", "colocation_id", "valid_from", "valid_to"
    )
    cand = pieces.join(cover, (F.col("sensor") == F.col("_p_sensor")) & _covers(F.col("seg_start")))
    agg = cand.groupBy("sensor", "seg_start", "seg_end").agg(
        F.min("station").alias("station"),
        F.max("station").alias("_max_station"),
        F.min("colocation_id").alias("colocation_id"),
    )
    return agg.where(F.col("station") == F.col("_max_station")).drop("_max_station")


def interval_join(instants: DataFrame, intervals: DataFrame, at: str, start: str, end: str) -> DataFrame:
    """Rows of ``instants`` with the interval ``[start, end)`` of their sensor that holds ``at``.

    An interval without an end is open. The few intervals are broadcast if they are small.
    """
    known = broadcast_if_small(intervals.withColumnRenamed("sensor", "_i_sensor"))
    inside = (F.col(start) <= F.col(at)) & (F.col(end).isNull() | (F.col(at) < F.col(end)))
    return instants.join(known, (F.col("sensor") == F.col("_i_sensor")) & inside).drop("_i_sensor")


def _attach(df: DataFrame, colocations: DataFrame, at: str) -> DataFrame:
    pieces = placement_segments(colocations).select("sensor", "seg_start", "seg_end", "station", "colocation_id")
    return interval_join(df, pieces, at, "seg_start", "seg_end").drop("seg_start", "seg_end")


def station_at(instants: DataFrame, colocations: DataFrame, keys=("sensor",), at: str = "hour") -> DataFrame:
    """Station of each ``(keys, at)`` row, when exactly one station covers it.

    Returns ``keys, at, station, colocation_id`` with the smallest covering
    id. Instants covered by no placement, or by two different stations, are
    absent; overlapping entries for one station count once.

    The lookup is an equi-join on the sensor plus a range condition against
    non-overlapping placement pieces (see ``placement_segments``), broadcast
    once their size is checked: every instant meets at most one piece, so
    the (large) instant side is neither shuffled nor multiplied.
    """
    keys = list(keys)
    return _attach(instants.select(*keys, at), colocations, at)


def place(df: DataFrame, colocations: DataFrame, keys=("sensor",), at: str = "hour") -> DataFrame:
    """Attach ``station`` to every row of ``df`` whose instant has one station.

    One pass over ``df``: no lookup is derived from ``df`` and joined back.
    """
    return _attach(df, colocations, at).drop("colocation_id")


def overlapping_placements(colocations: DataFrame) -> DataFrame:
    """Pairs ``a < b`` of one sensor's placements whose intervals share an instant.

    Placements are self-joined per sensor; a sensor has a handful of them, so
    the pair count stays proportional to the table.
    """
    a = colocations.select(
        "sensor",
        F.col("colocation_id").alias("colocation_a"),
        F.col("station").alias("station_a"),
        F.col("valid_from").alias("from_a"),
        F.col("valid_to").alias("to_a"),
    )
    b = colocations.select(
        F.col("sensor").alias("sensor_b"),
        F.col("colocation_id").alias("colocation_b"),
        F.col("station").alias("station_b"),
        F.col("valid_from").alias("from_b"),
        F.col("valid_to").alias("to_b"),
    )
    cond = (
        (F.col("sensor") == F.col("sensor_b"))
        & (F.col("colocation_a") < F.col("colocation_b"))
        & (F.col("to_b").isNull() | (F.col("from_a") < F.col("to_b")))
        & (F.col("to_a").isNull() | (F.col("from_b") < F.col("to_a")))
    )
    return a.join(b, cond).select(
        "sensor",
        "colocation_a",
        "colocation_b",
        (F.col("station_a") == F.col("station_b")).alias("same_station"),
        F.greatest("from_a", "from_b").alias("overlap_start"),
    )


def current_placement(colocations: DataFrame) -> DataFrame:
    """Open placement per sensor: greatest valid_from, ties to greatest id."""
    open_ = colocations.where(F.col("valid_to").isNull())
    return open_.groupBy("sensor").agg(
        F.max_by(F.col("station"), F.struct("valid_from", "colocation_id")).alias("station")
    )


def placement_at_instant(requests: DataFrame, colocations: DataFrame, at: str, key: str) -> DataFrame:
    """Station of the placement covering ``at`` per request row ``key``.

    Ties go to the greatest ``valid_from``. Requests no placement covers get NULL.
    """
    placements = broadcast_if_small(
        colocations.select(F.col("sensor").alias("_p_sensor"), "station", "valid_from", "valid_to", "colocation_id")
    )
    cand = requests.select(key, "sensor", at).join(
        placements, (F.col("sensor") == F.col("_p_sensor")) & _covers(F.col(at))
    )
    best = cand.groupBy(key).agg(
        F.max_by(F.col("station"), F.struct("valid_from", "colocation_id")).alias("placed_station")
    )
    return requests.join(best, key, "left")
