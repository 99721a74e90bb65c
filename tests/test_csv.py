"""Device CSV files: duplicate, time and sentinel rules on files written here."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from aircal.plans.exports import filter_timespan, read_sensor_csv_files

# Made-up memory-card export: a minute stamp that repeats and a failed read.
EXPORT = """datetime;raw_adc_no2_w;raw_adc_no2_a;sht_temp
17.06.2025 22:58;412.5;398;19.25
17.06.2025 22:58;430;401.5;19.5
17.06.2025 22:59;415;-999;19.25
17.06.2025 23:01;409.75;397;19
18.06.2025 00:00;407;396.5;18.75
"""


def _write(text: str, sensor: str = "dev-1", name: str = "day-1.csv") -> str:
    folder = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), sensor)
    os.makedirs(folder)
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as f:
        f.write(text)
    return path


def _wide(readings):
    return {
        (r.ts.replace(tzinfo=None), r.field): r.value
        for r in readings.collect()
    }


def test_first_of_equal_stamps_stays_and_failed_reads_go(spark):
    rows = read_sensor_csv_files(spark, _write(EXPORT, "aqs-900-0001"))
    cells = _wide(rows)
    assert sorted({t for t, _ in cells}) == [dt.datetime(2025, 6, 17, 22, 58), dt.datetime(2025, 6, 17, 23, 1), dt.datetime(2025, 6, 18)]
    assert {f: v for (t, f), v in cells.items() if t.minute == 58} == {"raw_adc_no2_w": 412.5, "raw_adc_no2_a": 398.0, "sht_temp": 19.25}
    assert {r.sensor for r in rows.select("sensor").collect()} == {"aqs-900-0001"}


def test_time_span_excludes_start_and_includes_end(spark):
    first, last = (dt.datetime(2025, 6, d, h, m, tzinfo=dt.timezone.utc) for d, h, m in ((17, 22, 58), (18, 0, 0)))
    span = _wide(filter_timespan(read_sensor_csv_files(spark, _write(EXPORT)), first, last))
    assert {t for t, _ in span} == {dt.datetime(2025, 6, 17, 23, 1), dt.datetime(2025, 6, 18)}


def test_one_field_of_an_export(spark):
    rows = read_sensor_csv_files(spark, _write(EXPORT)).where(F.col("field") == "sht_temp")
    assert [r.value for r in rows.orderBy("ts").collect()] == [19.25, 19.0, 18.75]


def test_missing_file_raises(spark):
    with pytest.raises(FileNotFoundError):
        read_sensor_csv_files(spark, "/tmp/this-file-does-not-exist.csv")


def test_edge_rules(spark):
    # Made-up export with CRLF endings, a comment, a repeated header, a first
    # duplicate holding -999, a NULL cell, an ISO stamp and an impossible date.
    text = (
        "datetime;a;b\r\n"
        "# logger dump\r\n"
        "03.03.2022 00:00;-999;1\r\n"
        "03.03.2022 00:00;5;1\r\n"
        "04.03.2022 00:00;;2\r\n"
        "datetime;a;b\r\n"
        "2022-03-05 00:00;1;1\r\n"
        "31.02.2022 00:00;1;1\r\n"
        "05.03.2022 00:00;1\r\n"
        "06.03.2022 00:00;nan;3   \r\n"
    )
    cells = _wide(read_sensor_csv_files(spark, _write(text)))
    instants = sorted({t for t, _ in cells})
    assert instants == [dt.datetime(2022, 3, 4), dt.datetime(2022, 3, 6)]
    assert cells[(dt.datetime(2022, 3, 4), "a")] is None and cells[(dt.datetime(2022, 3, 4), "b")] == 2.0
    assert cells[(dt.datetime(2022, 3, 6), "a")] is None and cells[(dt.datetime(2022, 3, 6), "b")] == 3.0
