"""Every job runs on tables that exist but hold no rows."""

import inspect
import tempfile

import pytest

from tickforge import jobs
from tickforge.sources.schemas import TABLES

JOBS = [name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__ and name != "read_tables"]


@pytest.fixture(scope="module")
def empty_dir(spark):
    folder = tempfile.mkdtemp(prefix="tickforge-empty-", dir="/tmp")
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_empty_tables(spark, empty_dir, name):
    out = getattr(jobs, name)(spark, empty_dir)
    rows = out.collect()
    one_row = {"refresh_due", "rate_present"}
    fixed = {"run_loader": 3, "run_marts": 4, "daily_run": 4, "export_snapshots": 2, "quality_report": 13}
    if name in one_row:
        assert len(rows) == 1
    elif name in fixed:
        assert len(rows) == fixed[name]
    elif name in ("missing_fx_dates", "plan_requests"):
        assert len(rows) > 0
    else:
        assert rows == []
