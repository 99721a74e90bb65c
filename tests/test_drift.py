"""Drift alerts against a plain per-sensor computation on the driver, on
hourly gap series built here: shifted stretches in both directions, missing
days that break runs, NULL gaps and a sensor with a constant baseline."""

import datetime as dt
import math
import random

from aircal.operators.drift import drift_alerts

UTC = dt.timezone.utc


def _gaps(seed=11):
    rnd = random.Random(seed)
    rows = []
    start = dt.datetime(2025, 6, 2, tzinfo=UTC)
    for sensor, shifts in (
        ("a", {9: 40, 10: 40, 11: 40, 12: 40, 15: -40, 16: -40, 17: -40}),
        ("b", {8: 30, 9: 30, 11: 30, 12: 30, 13: -30}),
        ("c", {}),
    ):
        for day in range(20):
            if sensor == "b" and day == 10:
                continue  # a silent day ends a run
            for h in range(rnd.choice([6, 12, 24])):
                t = start + dt.timedelta(days=day, hours=h)
                if sensor == "c":
                    v = 5.0 if day < 7 else 50.0
                else:
                    v = rnd.gauss(0, 10) + shifts.get(day, 0)
                rows.append((sensor, t, None if rnd.random() < 0.05 else v))
    return rows


def _brute(rows, baseline_days, z_threshold, min_days):
    out = {}
    for s in sorted({r[0] for r in rows}):
        by_day = {}
        for x, t, v in rows:
            if x == s and v is not None:
                by_day.setdefault(t.date(), []).append(v)
        first = min(by_day)
        base = [v for d, vs in by_day.items() if (d - first).days < baseline_days for v in vs]
        m = sum(base) / len(base)
        sd = math.sqrt(sum((v - m) ** 2 for v in base) / len(base))
        if sd <= 0:
            continue
        flagged = {}
        for d, vs in by_day.items():
            if (d - first).days < baseline_days:
                continue
            mean = sum(vs) / len(vs)
            z = (mean - m) / (sd / math.sqrt(len(vs)))
            if abs(z) > z_threshold:
                flagged[d] = ("up" if z > 0 else "down", mean - m, abs(z))
        days = sorted(flagged)
        i = 0
        while i < len(days):
            j = i
            while (
                j + 1 < len(days)
                and (days[j + 1] - days[j]).days == 1
                and flagged[days[j + 1]][0] == flagged[days[i]][0]
            ):
                j += 1
            run = days[i : j + 1]
            if len(run) >= min_days:
                out[(s, run[0], run[-1], len(run), flagged[run[0]][0])] = (
                    sum(flagged[d][1] for d in run) / len(run),
                    max(flagged[d][2] for d in run),
                )
            i = j + 1
    return out


def test_drift_alerts_match_a_plain_computation(spark):
    rows = _gaps()
    df = spark.createDataFrame(rows, "sensor string, hour timestamp, gap double")
    for baseline_days, z, min_days in ((7, 3.0, 3), (5, 2.0, 2)):
        got = {
            (r.sensor, r.first_day, r.last_day, r.days, r.direction): (r.mean_shift, r.max_z)
            for r in drift_alerts(df, baseline_days, z, min_days).collect()
        }
        want = _brute(rows, baseline_days, z, min_days)
        assert set(got) == set(want)
        for k, (shift, peak) in want.items():
            assert math.isclose(got[k][0], shift, rel_tol=1e-9, abs_tol=1e-9)
            assert math.isclose(got[k][1], peak, rel_tol=1e-9)
    runs = {(r.sensor, r.direction, r.days) for r in drift_alerts(df, 7, 3.0, 3).collect()}
    assert ("a", "up", 4) in runs and ("a", "down", 3) in runs
    assert not any(s == "c" for s, _, _ in runs)
