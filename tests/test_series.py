"""Order-dependent operators against a plain sort-and-scan on the driver,
with series that cross many bucket edges (built here, including NULLs)."""

import datetime as dt
import random

from aircal.operators.series import constant_runs, gaps, positions, sessions, with_previous

UTC = dt.timezone.utc


def utc(t):
    """Collected timestamps are naive in the (UTC) session zone."""
    if t is None:
        return None
    return t.replace(tzinfo=UTC) if t.tzinfo is None else t.astimezone(UTC)


def _series(seed=3, n=400):
    rnd = random.Random(seed)
    rows = []
    for sensor in ("a", "b"):
        t = dt.datetime(2025, 6, 2, tzinfo=UTC)
        for _ in range(n):
            t += dt.timedelta(minutes=rnd.choice([1, 2, 5, 31, 45, 90, 200]))
            v = rnd.choice([1.0, 1.0, 1.0, 2.0, None])
            rows.append((sensor, t, v))
    return rows


def test_previous_and_positions_match_a_scan(spark):
    rows = _series()
    df = spark.createDataFrame(rows, "sensor string, ts timestamp, v double")
    got = {(r.sensor, utc(r.ts)): (utc(r.prev_ts), r.prev_v) for r in with_previous(df, ["sensor"], "ts", ["v"]).collect()}
    pos = {(r.sensor, utc(r.ts)): (r.position, r.series_rows) for r in positions(df, ["sensor"], "ts", "hour").collect()}
    for s in ("a", "b"):
        seq = sorted((t, v) for x, t, v in rows if x == s)
        for i, (t, v) in enumerate(seq):
            prev = (seq[i - 1][0], seq[i - 1][1]) if i else (None, None)
            pt, pv = got[(s, t)]
            assert (pt, pv) == prev
            assert pos[(s, t)] == (i + 1, len(seq))


def test_gaps_sessions_and_runs_match_a_scan(spark):
    rows = _series(seed=5)
    df = spark.createDataFrame(rows, "sensor string, ts timestamp, v double")
    g = {(r.sensor, utc(r.gap_start)) for r in gaps(df, ["sensor"], "ts", 60).collect()}
    ses = {(r.sensor, utc(r.session_start), r.samples) for r in sessions(df, ["sensor"], "ts", 30).collect()}
    runs = {(r.sensor, utc(r.run_start), r.length) for r in constant_runs(df, ["sensor"], "ts", ["v"], 3).collect()}
    eg, es, er = set(), set(), set()
    for s in ("a", "b"):
        seq = sorted((t, v) for x, t, v in rows if x == s)
        start, count = seq[0][0], 0
        run_start, run_len, run_val = None, 0, None
        for i, (t, v) in enumerate(seq):
            if i and t - seq[i - 1][0] > dt.timedelta(hours=1):
                eg.add((s, seq[i - 1][0]))
            if i and t - seq[i - 1][0] > dt.timedelta(minutes=30):
                es.add((s, start, count))
                start, count = t, 0
            count += 1
            if v is not None and v == run_val:
                run_len += 1
            else:
                if run_val is not None and run_len >= 3:
                    er.add((s, run_start, run_len))
                run_start, run_len, run_val = (t, 1, v) if v is not None else (None, 0, None)
        es.add((s, start, count))
        if run_val is not None and run_len >= 3:
            er.add((s, run_start, run_len))
    assert g == eg and ses == es and runs == er
