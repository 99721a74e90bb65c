"""Every job with a set-based statement of its result, compared with DuckDB."""

import pytest

from aircal.plans import batches
from aircal.plans import reference_sql as S

from comparing import assert_same_rows, data_dir, duck


def test_batch_upsert_equals_full_ingest(spark):
    src = data_dir("sf0.001")
    assert_same_rows(batches.upsert_sensor_batches(spark, src), S.CLEAN_SENSOR_GAS_CLIMATE, duck(src))
