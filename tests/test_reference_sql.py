"""Every query with reference SQL matches it on the clean and the dirty tables."""

import os

import pytest

from compare import assert_same_rows, duckdb_result
from tickforge import jobs
from tickforge.reference_sql import reference_sql_files

DATA_ROOT = os.environ["TEST_DATA_DIR"]
NAMES = sorted(reference_sql_files())


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name):
    folder = f"{DATA_ROOT}/sf0.01"
    expected = duckdb_result(folder, reference_sql_files()[name].read_text())
    assert_same_rows(getattr(jobs, name)(spark, folder), expected)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_dirty_tables(spark, name):
    folder = f"{DATA_ROOT}/odd"
    expected = duckdb_result(folder, reference_sql_files()[name].read_text())
    assert_same_rows(getattr(jobs, name)(spark, folder), expected)


ZONE_SENSITIVE = ["refresh_due", "refresh_universe", "universe_changes", "resume_cursors",
                  "sync_candles", "decode_kline_pages", "hourly_gaps", "hourly_candles_from_ticks",
                  "candles_without_rate", "stream_hourly_candles"]
