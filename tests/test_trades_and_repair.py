"""Trades with the signals of their time, and repaired history, against plain SQL over the same candles."""

import datetime as dt

import duckdb
import pytest

from compare import assert_same_rows
from tickforge import jobs
from tickforge.operators.last_known import join_last_known
from tickforge.plans.repair import repair_candle_history
from tickforge.plans.stored_tables import store_over

COUNTED = """(SELECT tick_id, min(struct_pack(ts, symbol, price, quantity)) AS t FROM '{0}/ticks.parquet'
              WHERE price IS NOT NULL AND quantity IS NOT NULL GROUP BY tick_id)"""


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_trades_with_signals_equal_an_asof_join(spark, request, scratch, folder):
    folder = request.getfixturevalue(folder)
    jobs.fct_crypto_signals(spark, folder).write.parquet(f"{scratch}/signals")
    jobs.stg_fx_rates(spark, folder).write.parquet(f"{scratch}/fx")
    expected = duckdb.sql(f"""
        SELECT tick_id, t.symbol AS symbol, t.ts AS ts, t.price AS price, t.quantity AS quantity,
               t.price * t.quantity * fx.usd_ngn_rate AS value_ngn, price_timestamp AS signal_timestamp,
               moving_avg_7d_usd, rsi_14h, trend_signal
        FROM {COUNTED.format(folder)} AS trades
        ASOF LEFT JOIN '{scratch}/signals/*.parquet' AS s
          ON trades.t.symbol = s.symbol AND trades.t.ts >= s.price_timestamp + INTERVAL 1 HOUR
        LEFT JOIN '{scratch}/fx/*.parquet' AS fx ON fx.fx_date = CAST(t.ts AS DATE)""").df()
    assert_same_rows(jobs.trades_with_signals(spark, folder), expected, ["tick_id"])


def test_facts_are_carried_over_hours_and_never_back(spark):
    at = lambda hour, minute=0: dt.datetime(2025, 1, 1, hour, minute)
    rows = spark.createDataFrame([("a", at(1), 0), ("a", at(2, 30), 1), ("a", at(2, 31), 2), ("a", at(9), 3), ("b", at(9), 4)],
                                 "k string, t timestamp_ntz, i int")
    facts = spark.createDataFrame([("a", at(1, 1), "x"), ("a", at(2, 30), "y"), ("a", at(9), "z"), ("a", at(9, 1), "late")],
                                  "k string, known_at timestamp_ntz, known string")
    got = {row["i"]: row["known"] for row in join_last_known(rows, facts, "k", "t").collect()}
    assert got == {0: None, 1: "y", 2: "y", 3: "z", 4: None}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_repair_lists_damaged_hours_and_mends_those_with_a_source(spark, request, scratch, folder):
    folder = request.getfixturevalue(folder)
    con = duckdb.connect()
    for name, rows in {"stored": jobs.stg_crypto_prices(spark, folder), "gaps": jobs.hourly_gaps(spark, folder),
                       "traded": jobs.hourly_candles_from_ticks(spark, folder)}.items():
        rows.write.parquet(f"{scratch}/{name}")
        con.execute(f"CREATE VIEW {name} AS FROM '{scratch}/{name}/*.parquet'")
    from tickforge.sources.payloads import decode_kline_pages
    tables = jobs.read_tables(spark, folder)
    pages = tables["kline_pages"].unionByName(tables["backfill_pages"])
    decode_kline_pages(pages).write.parquet(f"{scratch}/paged")
    expected = con.execute(f"""
        WITH damaged AS (
            SELECT symbol, unnest(range(gap_start, gap_end + INTERVAL 1 MINUTE, INTERVAL 1 HOUR)) AS open_time, 'missing' AS problem,
                   NULL AS open, NULL AS high, NULL AS low, NULL AS close, NULL AS volume, NULL AS close_time FROM gaps
            UNION ALL
            SELECT symbol, price_timestamp, CASE WHEN close_time < price_timestamp + INTERVAL 3599999 MILLISECOND THEN 'unfinished'
                   WHEN open_price + high_price + low_price + price_usd + volume_crypto IS NULL THEN 'incomplete' END AS problem,
                   open_price, high_price, low_price, price_usd, volume_crypto, close_time FROM stored WHERE problem IS NOT NULL
        ), paged AS (
            FROM '{scratch}/paged/*.parquet'
            QUALIFY row_number() OVER (PARTITION BY symbol, open_time ORDER BY fetched_at DESC, page_id DESC, position DESC) = 1
        ), sources AS (
            SELECT 1 AS place, 'pages' AS source, symbol, open_time, open, high, low, close, volume, close_time FROM paged
            WHERE close_time >= open_time + INTERVAL 3599999 MILLISECOND
            UNION ALL SELECT 2, 'trades', symbol, open_time, open, high, low, close, volume, close_time FROM traded
            UNION ALL SELECT 3, NULL, symbol, open_time, open, high, low, close, volume, close_time FROM damaged
        )
        SELECT d.symbol, d.open_time, problem, source, s.open, s.high, s.low, s.close, s.volume, s.close_time
        FROM damaged d JOIN sources s ON s.symbol = d.symbol AND s.open_time = d.open_time
        QUALIFY row_number() OVER (PARTITION BY d.symbol, d.open_time ORDER BY place) = 1""").df()
    store = store_over(spark, folder, "repair")
    before = store.read("raw_klines").count()
    report = repair_candle_history(store, pages, tables["ticks"])
    assert_same_rows(report, expected, ["symbol", "open_time"])
    left = {(row["symbol"], row["open_time"]) for row in report.where("source IS NULL").collect()}
    again = repair_candle_history(store, pages, tables["ticks"])
    assert {(row["symbol"], row["open_time"]) for row in again.collect()} == left
    assert store.read("raw_klines").count() >= before - report.count()
