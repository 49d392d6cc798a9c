"""Streaming jobs: results equal the batch jobs whatever the batching, across restarts."""

import os
import datetime as dt
import json

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from compare import assert_same_rows
from tickforge import jobs
from tickforge.operators.candles import hourly_candles_from_ticks
from tickforge.sources.schemas import KLINE_PAGES, TICKS
from tickforge.streaming import candle_ingest
from tickforge.streaming import hourly_candles as trade_stream


# The pages below are made up for the test; page 3 is deliberately corrupted.


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _land(spark, df, folder, n_files, order_by):
    """Write ``df`` as ``n_files`` parquet files in arrival order (NULLs kept)."""
    os.makedirs(folder, exist_ok=True)
    table = df.orderBy(*order_by).toArrow()
    size = -(-table.num_rows // n_files)
    for i in range(n_files):
        pq.write_table(table.slice(i * size, size), f"{folder}/land-{i:03d}.parquet")


def _page(pid, opens, fetched, close):
    body = json.dumps([[o, "1", "2", "0.5", close, "3", o + 3_599_999, "1", 1, "1", "1", "0"] for o in opens])
    return (pid, "AAAUSDT", opens[0], dt.date(2025, 1, 1), 200, fetched, body)


def test_page_ingest_is_order_free_and_restartable(spark, scratch):
    h = 3_600_000
    s = 1735689600000
    pages = spark.createDataFrame([
        _page(1, [s, s + h], dt.datetime(2025, 1, 2), "1"),
        _page(2, [s + h, s + 2 * h], dt.datetime(2025, 1, 3), "2"),
        (3, "AAAUSDT", s, dt.date(2025, 1, 1), 200, dt.datetime(2025, 1, 4), '[[1,"x"]]'),
        _page(4, [s], dt.datetime(2025, 1, 1), "0")], KLINE_PAGES)
    landing = f"{scratch}/landing"
    _land(spark, pages, landing, 4, ["page_id"])
    files = sorted(os.listdir(landing))
    store, ck = f"{scratch}/store", f"{scratch}/ck"
    # first run sees two files, the restart sees the rest
    os.makedirs(f"{scratch}/late", exist_ok=True)
    for f in files[2:]:
        os.rename(f"{landing}/{f}", f"{scratch}/late/{f}")
    candle_ingest.ingest_pages(spark, landing, store, ck, file_glob="land-*.parquet", files_per_batch=1)
    for f in files[2:]:
        os.rename(f"{scratch}/late/{f}", f"{landing}/{f}")
    candle_ingest.ingest_pages(spark, landing, store, ck, file_glob="land-*.parquet", files_per_batch=1)
    got = {r["open_time"]: r["close"] for r in candle_ingest.stored_candles(spark, store).collect()}
    t = dt.datetime(2025, 1, 1)
    assert got == {t: 1.0, t + dt.timedelta(hours=1): 2.0, t + dt.timedelta(hours=2): 2.0}
    assert [r["page_id"] for r in candle_ingest.rejected_pages(spark, store).collect()] == [3]
    # a third run with nothing new changes nothing
    candle_ingest.ingest_pages(spark, landing, store, ck, file_glob="land-*.parquet", files_per_batch=1)
    assert len(candle_ingest.stored_candles(spark, store).collect()) == 3


def test_trade_stream_equals_batch_candles(spark, odd, scratch):
    """Shuffled rows, several files, a restart, and trade ids with differing rows."""
    ticks = spark.read.schema(TICKS).parquet(f"{odd}/ticks.parquet")
    landing = f"{scratch}/landing"
    _land(spark, ticks, landing, 4, [F.xxhash64("tick_id", "ts", "received_at", "price")])
    store, ck = f"{scratch}/store", f"{scratch}/ck"
    files = sorted(os.listdir(landing))
    os.makedirs(f"{scratch}/late", exist_ok=True)
    for f in files[2:]:
        os.rename(f"{landing}/{f}", f"{scratch}/late/{f}")
    trade_stream.stream_hourly_candles(spark, landing, store, ck, files_per_batch=1)
    for f in files[2:]:
        os.rename(f"{scratch}/late/{f}", f"{landing}/{f}")
    trade_stream.stream_hourly_candles(spark, landing, store, ck, files_per_batch=1)
    assert_same_rows(trade_stream.stored_candles(spark, store), hourly_candles_from_ticks(ticks).toPandas())


def test_streams_read_tables_of_several_files(spark, sf001, scratch):
    for name in ("ticks", "kline_pages"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    for job in (jobs.stream_hourly_candles, jobs.stream_candle_ingest):
        assert_same_rows(job(spark, scratch), job(spark, sf001).toPandas())


def test_candles_do_not_depend_on_landing_times(spark, odd):
    ticks = spark.read.schema(TICKS).parquet(f"{odd}/ticks.parquet")
    newest = ticks.agg(F.max("received_at")).first()[0]
    reversed_landing = ticks.withColumn("received_at", F.lit(newest) - (F.col("received_at") - F.lit(dt.datetime(2026, 1, 1))))
    assert_same_rows(hourly_candles_from_ticks(reversed_landing), hourly_candles_from_ticks(ticks).toPandas())


def test_a_trade_that_moves_to_another_day_corrects_both(spark, scratch):
    """Made-up trades: a later file restates trade 1 a day earlier and repeats trade 2 in a later, losing form."""
    day = lambda d, hour=5: dt.datetime(2026, 3, d, hour, 10)
    batches = [[(1, "AAAUSDT", day(6), 2.0, 1.0), (2, "AAAUSDT", day(7), 3.0, 1.0)],
               [(1, "AAAUSDT", day(5), 4.0, 1.0), (2, "AAAUSDT", day(8), 9.0, 1.0)],
               [(1, "AAAUSDT", day(6), 2.0, 1.0), (3, "AAAUSDT", day(6), None, 1.0)]]
    for i, rows in enumerate(batches):
        df = spark.createDataFrame([(*row, False, day(9)) for row in rows], TICKS)
        df.coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        trade_stream.stream_hourly_candles(spark, f"{scratch}/landing", f"{scratch}/store", f"{scratch}/ck")
        got = {row["open_time"].day: row["close"] for row in trade_stream.stored_candles(spark, f"{scratch}/store").collect()}
        assert got == ({6: 2.0, 7: 3.0} if i == 0 else {5: 4.0, 7: 3.0})
    stored = trade_stream.TradeStore(spark, f"{scratch}/store/trade_store").on_days([dt.date(2026, 3, 7)], 3)
    plan = stored._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "day#" in plan.split("PartitionFilters: [")[1].split("]")[0]
