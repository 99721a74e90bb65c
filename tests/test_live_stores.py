"""The hourly store and the estimate stream on small built feeds, with stops and replays."""

import datetime as dt
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from aircal.fields import CHANNELS, LINEAR_FEATURES
from aircal.operators.clean import DELIVERIES_PER_TASK, collapse_deliveries
from aircal.operators.merge import merge_batch
from aircal.plans import store
from aircal.streaming import estimates
from aircal.streaming.ingest import merge_stream_batch

UTC = dt.timezone.utc
START = dt.datetime(2025, 6, 2, tzinfo=UTC)
SCHEMA = "sensor string, ts timestamp, received_at timestamp, " + ", ".join(f"{c} double" for c in CHANNELS)


def feed(days=3):
    """Deliveries by arrival day: on time, resent, repeated and two days late."""
    pick, by_day = random.Random(5), [[] for _ in range(days)]
    for sensor in ("a", "b", "unknown"):
        for k in range(0, 60 * days, 7):
            ts = START + dt.timedelta(minutes=24 * k)
            values = [None if pick.random() < 0.02 else float(pick.randrange(100, 300)) for _ in CHANNELS]
            arrivals = [ts + dt.timedelta(minutes=2 if pick.random() < 0.8 else 2 * 1440)]
            arrivals += [arrivals[0] + dt.timedelta(days=1)] * (pick.random() < 0.3) + arrivals * (pick.random() < 0.2)
            for at in arrivals:
                if (at - START).days < days:
                    by_day[(at - START).days].append((sensor, ts, at, *values))
    return by_day


@pytest.fixture(scope="module")
def sensors(spark):
    return spark.createDataFrame([("a", START), ("b", START + dt.timedelta(hours=5))], "sensor string, installed_at timestamp")


def clean(by_day):
    """Known samples with their first arrival, as the clean table has them."""
    first = {}
    for sensor, ts, at, *values in sorted((r for rows in by_day for r in rows), key=lambda r: r[2]):
        if sensor == "a" or (sensor == "b" and ts >= START + dt.timedelta(hours=5)):
            first.setdefault((sensor, ts), (at, dict(zip(CHANNELS, values))))
    return first


def test_hours_are_renewed_only_by_news(spark, sensors):
    root, by_day = tempfile.mkdtemp(prefix="run-", dir="/tmp"), feed()
    merge = lambda k: store.refresh_hours(spark, root, spark.createDataFrame(by_day[k], SCHEMA), sensors, (START + dt.timedelta(days=k)).date())
    rows = lambda: sorted(tuple(r) for r in store.current_hours(spark, root).collect())
    assert all(merge(k) for k in range(len(by_day)))
    hours = {}
    for (sensor, ts), (at, values) in clean(by_day).items():
        hours.setdefault((sensor, ts.replace(minute=0)), []).append((at, values))
    found = rows()
    assert [(r[0], r[1].astimezone(UTC)) for r in found] == sorted(hours)
    for sensor, hour, updated_on, n, *means in found:
        held = hours[sensor, hour.astimezone(UTC)]
        assert (n, updated_on) == (len(held), max(at for at, _ in held).date())
        for field, mean in zip(LINEAR_FEATURES, means):
            values = [v[field] for _, v in held if v[field] is not None]
            assert mean == pytest.approx(sum(values) / len(values)) if values else mean is None
    assert not any(merge(k) for k in range(len(by_day))) and rows() == found


def test_every_sample_is_estimated_once_whatever_stops_the_stream(spark, sensors, monkeypatch):
    root, by_day = tempfile.mkdtemp(prefix="run-", dir="/tmp"), feed()
    models = spark.createDataFrame([("a", 1.5, [0.5] * 8)], "sensor string, intercept double, coef array<double>")
    since = START + dt.timedelta(hours=10)
    start = lambda: estimates.start_estimates(spark, f"{root}/landing", spark.createDataFrame([], SCHEMA).schema, sensors, models, root, since)
    write, calls = estimates.write_delta, []

    def failing(*args, **kwargs):
        calls.append(args)
        if len(calls) == 2:
            raise OSError("the stream is stopped between two tables")
        write(*args, **kwargs)

    monkeypatch.setattr(estimates, "write_delta", failing)
    for k, rows in enumerate(by_day):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(os.path.join(root, "landing", str(k)))
    with pytest.raises(Exception, match="stopped between"):
        start().awaitTermination()
    start().awaitTermination()
    found = {(r.sensor, r.ts.astimezone(UTC)): r for r in estimates.estimates(spark, root).collect()}
    wanted = {k: v for k, v in clean(by_day).items() if k[0] == "a" and k[1] >= since and None not in [v[1][f] for f in LINEAR_FEATURES]}
    assert set(found) == set(wanted) and estimates.estimates(spark, root).count() == len(wanted) > 0
    for key, (at, values) in wanted.items():
        assert found[key].received_at.astimezone(UTC) == at
        assert found[key].estimate == pytest.approx(1.5 + 0.5 * sum(values[f] for f in LINEAR_FEATURES))


def test_tasks_follow_the_deliveries_and_keep_hours_together(spark):
    rows = spark.createDataFrame([r for day in feed() for r in day], SCHEMA)
    samples = collapse_deliveries(rows, CHANNELS, 40 * DELIVERIES_PER_TASK)
    placed = samples.select("sensor", F.date_trunc("hour", "ts").alias("hour"), F.spark_partition_id().alias("task")).distinct().collect()
    assert len({r.task for r in placed}) > 20
    assert len({(r.sensor, r.hour) for r in placed}) == len(placed)


def test_a_batch_reads_only_the_days_it_touches(spark, sensors):
    table, by_day = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/samples", feed()
    merge = lambda k: merge_batch(spark, table, spark.createDataFrame(by_day[k], SCHEMA), sensors)
    first = merge(0)
    # Made up for the test: a file of another day that can't be read.
    os.makedirs(f"{table}/day=2020-01-01")
    with open(f"{table}/day=2020-01-01/part-0.parquet", "w") as f:
        f.write("not a table")
    assert first == len({r[:2] for r in by_day[0]}) and merge(1) > 0 and merge(1) == merge(0) == 0


def test_new_samples_are_found_once(spark, sensors):
    root, by_day = tempfile.mkdtemp(prefix="run-", dir="/tmp"), feed()
    seen = spark.sparkContext.accumulator(0)

    def noted(value):
        seen.add(1)
        return value

    note = F.udf(noted, "double").asNondeterministic()
    for k, rows in enumerate(by_day):
        before = seen.value
        batch = spark.createDataFrame(rows, SCHEMA).withColumn(CHANNELS[0], note(CHANNELS[0]))
        merge_stream_batch(spark, f"{root}/samples", batch, sensors, k).agg(F.sum(CHANNELS[0])).collect()
        assert seen.value - before == len(rows)
