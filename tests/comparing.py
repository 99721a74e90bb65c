"""Where the test tables lie, and comparison of Spark results with DuckDB statements."""

import datetime as dt
import math
import os

import duckdb

TABLES = ("sensor_readings", "station_readings", "sensors", "stations", "colocations", "placement_log", "export_lines", "run_configs")


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "timestamp") and hasattr(v, "tzinfo"):
        return (v if v.tzinfo else v.replace(tzinfo=dt.timezone.utc)).timestamp()
    return v


def _key(r):
    return tuple((x is None, str(x) if not isinstance(x, float) else f"{x:.6e}") for x in r)


def assert_same_rows(spark_df, sql: str, con, rel=1e-6):
    """The DataFrame holds the same rows (any order, floats to ``rel``) as the SQL."""
    res = con.execute(sql)
    dcols = [c[0].lower() for c in res.description]
    assert [c.lower() for c in spark_df.columns] == dcols
    left = sorted((tuple(_norm(x) for x in r) for r in spark_df.collect()), key=_key)
    right = sorted((tuple(_norm(x) for x in r) for r in res.fetchall()), key=_key)
    assert len(left) == len(right)
    for a, b in zip(left, right):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert (x is None and y is None) or (
                    x is not None and y is not None and abs(x - y) <= rel * max(1.0, abs(x), abs(y))
                ), (a, b)
            else:
                assert x == y, (a, b)
