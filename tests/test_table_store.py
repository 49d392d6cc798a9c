"""Stored tables outlive a run, and a stopped run leaves them as they were."""

import datetime as dt

import duckdb
import pandas as pd
import pytest

from tickforge import jobs
from tickforge.plans import loader, marts
from tickforge.plans.stored_tables import LOADED, open_store
from tickforge.sources.schemas import RAW_FX_RATES


def _rates(spark, *rows):
    return spark.createDataFrame([(dt.date(2025, 1, day), "USD", "NGN", rate, None) for day, rate in rows], RAW_FX_RATES)


def _stored(store):
    return {row["date"].day: row["rate"] for row in store.read("raw_fx_rates").collect()}


def test_a_stopped_run_changes_nothing_and_the_next_goes_on(spark, scratch):
    first = open_store(spark, scratch)
    assert not first.exists("raw_fx_rates")
    first.ensure("raw_fx_rates")
    assert _stored(first) == {}
    first.upsert("raw_fx_rates", _rates(spark, (1, 10.0), (2, 20.0)))
    assert first.commit() == 1
    stopped = open_store(spark, scratch)
    stopped.upsert("raw_fx_rates", _rates(spark, (2, 21.0), (3, 30.0)))
    assert _stored(stopped) == {1: 10.0, 2: 21.0, 3: 30.0}
    assert _stored(open_store(spark, scratch)) == {1: 10.0, 2: 20.0}
    following = open_store(spark, scratch)
    following.upsert("raw_fx_rates", _rates(spark, (4, 40.0)))
    following.commit()
    assert _stored(open_store(spark, scratch)) == {1: 10.0, 2: 20.0, 4: 40.0}
    with pytest.raises(RuntimeError, match="raw_fx_rates"):
        stopped.commit()


def test_runs_that_change_different_tables_both_count(spark, scratch):
    one, other = open_store(spark, scratch), open_store(spark, scratch)
    one.replace("raw_fx_rates", _rates(spark, (1, 10.0)))
    other.ensure("target_coins")
    assert (one.commit(), other.commit(), other.commit()) == (1, 2, 2)
    now = open_store(spark, scratch)
    assert _stored(now) == {1: 10.0} and now.exists("target_coins") and not now.exists("raw_klines")


def test_a_replaced_table_stays_readable_as_opened(spark, scratch):
    store = open_store(spark, scratch)
    old = store.replace("raw_fx_rates", _rates(spark, (1, 10.0)))
    store.commit()
    store.replace("raw_fx_rates", _rates(spark, (5, 50.0)))
    assert [row["rate"] for row in old.collect()] == [10.0]
    assert _stored(open_store(spark, scratch)) == {1: 10.0}
    store.commit()
    assert _stored(open_store(spark, scratch)) == {5: 50.0}


def test_catching_up_can_stop_after_any_run(spark, sf001, scratch):
    tables = jobs.read_tables(spark, sf001)
    pages = tables["kline_pages"].unionByName(tables["backfill_pages"])
    whole = sorted(map(tuple, jobs.catch_up_loader(spark, sf001).collect()))
    first = open_store(spark, scratch)
    for name in LOADED:
        first.adopt(name, f"{sf001}/{name}.parquet")
    for most_runs in (1, 2):
        log = loader.catch_up(open_store(spark, scratch) if most_runs > 1 else first, tables, pages, most_runs=most_runs)
    assert {row["run"] for row in log.collect()} == {1, 2, 3}
    assert sorted(map(tuple, loader.catch_up(open_store(spark, scratch), tables, pages).collect())) == whole
    after = open_store(spark, scratch).read("raw_klines")
    stored = tables["raw_klines"].count()
    assert after.count() == stored + sum(row[3] for row in whole)


def test_a_second_cycle_over_the_same_pages_starts_from_the_stored_tables(spark, sf001, scratch):
    tables = jobs.read_tables(spark, sf001)
    held = 0
    for _ in range(2):
        changes = {row["mart"]: row for row in marts.daily_run(open_store(spark, scratch), tables).collect()}
        history = changes["fct_price_history"]
        assert history["n_before"] == held and history["n_after"] == held + history["n_added"] > 0
        held = history["n_after"]
    assert changes["dim_coins"]["n_changed"] == changes["dim_coins"]["n_added"] == 0
    assert open_store(spark, scratch).read("quality_report").count() == 13
