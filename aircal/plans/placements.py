"""Checks of the placement log against what the sensors measured."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aircal.config import job
from aircal.fields import PLAUSIBLE_RANGES
from aircal.functions.exprs import pearson
from aircal.operators.correlate import mask_out_of_range
from aircal.operators.placement import interval_join
from aircal.plans.common import sensor_hours, station_hours
from aircal.sources.tables import Tables

ELECTRODES = ["raw_adc_no2_w", "raw_adc_no2_a"]
LEAST_DROP = 0.2
LEAST_HOURS = 24


def stays(log: DataFrame) -> DataFrame:
    """``sensor, station, placed_at, left_at`` for each time a sensor stood at one station.

    An entry holds until the sensor's next one; of entries made for one instant the last
    counts. Entries in a row that name the same station are one stay. The latest stay has
    no ``left_at``. Windows hold the few entries of one sensor.
    """
    entries = log.groupBy("sensor", "placed_at").agg(F.max_by("station", "entry_id").alias("station"))
    by_time = Window.partitionBy("sensor").orderBy("placed_at")
    moved = entries.withColumn("before", F.lag("station").over(by_time)).where("not station <=> before").drop("before")
    return moved.withColumn("left_at", F.lead("placed_at").over(by_time))


def stay_correlations(log: DataFrame, signal: DataFrame, reference: DataFrame) -> DataFrame:
    """Per stay, ``n`` hours with both values and their Pearson correlation ``r``.

    ``signal`` holds ``sensor, hour, signal`` and ``reference`` ``station, hour, reference``.
    Stays without such an hour have ``n`` 0.
    """
    stayed = stays(log)
    placed = interval_join(signal, stayed, "hour", "placed_at", "left_at")
    found = placed.join(reference, ["station", "hour"]).groupBy("sensor", "placed_at").agg(F.count(F.lit(1)).alias("n"), pearson("signal", "reference").alias("r"))
    return stayed.join(found, ["sensor", "placed_at"], "left").fillna(0, ["n"])


@job
def sensor_swap_detection(spark: SparkSession, source: str, least_drop: float = LEAST_DROP, least_hours: int = LEAST_HOURS) -> DataFrame:
    """Stays in which a sensor follows its logged station much less than in the stay before.

    Such a drop of the correlation between NO2 electrodes and station NO2 hints that the log
    names the wrong station. Hours with an electrode outside its plausible range are left out.
    """
    ranges = {c: PLAUSIBLE_RANGES[c] for c in ELECTRODES}
    hours = mask_out_of_range(sensor_hours(spark, source, ELECTRODES, complete=False), ranges).dropna(subset=ELECTRODES)
    signal = hours.select("sensor", "hour", (F.col(ELECTRODES[0]) - F.col(ELECTRODES[1])).alias("signal"))
    reference = station_hours(spark, source, ["ref_no2"]).withColumnRenamed("ref_no2", "reference")
    found = stay_correlations(Tables(spark, source).placement_log(), signal, reference)
    by_time = Window.partitionBy("sensor").orderBy("placed_at")
    both = found.withColumns({f"previous_{c}": F.lag(c).over(by_time) for c in ("station", "n", "r")})
    dropped = (F.col("previous_r") - F.col("r") >= least_drop) & (F.least("n", "previous_n") >= least_hours)
    return both.where(dropped).select("sensor", "placed_at", "station", "n", "r", "previous_station", "previous_n", "previous_r")
