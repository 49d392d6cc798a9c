"""Hand-computed signal cases: row frames, partial frames, RSI edges, flat prices."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tickforge.plans import models as M
from tickforge.operators.indicators import add_signals

T0 = dt.datetime(2025, 1, 1, 0, 0)
SCHEMA = ("symbol string, price_timestamp timestamp_ntz, open_price double, high_price double, "
          "low_price double, price_usd double")


def _prices(spark, closes, step=dt.timedelta(hours=1), symbol="AAAUSDT", opens=None):
    rows = []
    for i, c in enumerate(closes):
        o = opens[i] if opens else c
        rows.append((symbol, T0 + i * step, o, None if c is None else c + 1,
                     None if c is None else c - 1, c))
    return spark.createDataFrame(rows, SCHEMA)


def _signals(df):
    return [r.asDict() for r in add_signals(df).orderBy("price_timestamp").collect()]


def test_five_hours(spark):
    out = _signals(_prices(spark, [10.0, 12.0, 11.0, 11.0, 14.0]))
    assert [r["moving_avg_7d_usd"] for r in out] == pytest.approx([10, 11, 11, 11, 11.6])
    assert [r["rsi_14h"] for r in out] == pytest.approx([100, 100, 200 / 3, 200 / 3, 250 / 3])
    assert [r["trend_signal"] for r in out] == ["Bearish", "Bullish", "Bearish", "Bearish", "Bullish"]


def test_frames_count_rows_not_hours(spark):
    hourly = _signals(_prices(spark, [10.0, 12.0, 11.0, 11.0, 14.0]))
    weekly = _signals(_prices(spark, [10.0, 12.0, 11.0, 11.0, 14.0], step=dt.timedelta(days=7)))
    for a, b in zip(hourly, weekly):
        for col in ("moving_avg_7d_usd", "rsi_14h", "trend_signal"):
            assert a[col] == b[col]


def test_moving_average_frame_edge(spark):
    out = _signals(_prices(spark, [float(i) for i in range(1, 171)]))
    assert [r["moving_avg_7d_usd"] for r in out[-3:]] == pytest.approx([84.5, 85.5, 86.5])
    assert out[0]["moving_avg_7d_usd"] == 1.0


def test_rsi_frame_edge(spark):
    out = _signals(_prices(spark, [10.0] + [9.0] * 15))
    rsi = [r["rsi_14h"] for r in out]
    assert rsi[0] == 100.0
    assert rsi[1:15] == [0.0] * 14
    assert rsi[15] == 100.0


def test_flat_price_is_bearish_with_rsi_100(spark):
    out = _signals(_prices(spark, [0.9999] * 200))
    assert {r["trend_signal"] for r in out} == {"Bearish"}
    assert {r["rsi_14h"] for r in out} == {100.0}
    assert all(r["moving_avg_7d_usd"] == pytest.approx(0.9999) for r in out)


def test_volatility_fraction_and_zero_open(spark):
    rows = [("AAAUSDT", T0, 10.0, 12.0, 9.0, 11.0), ("AAAUSDT", T0 + dt.timedelta(hours=1), 0.0, 12.0, 9.0, 11.0)]
    out = _signals(spark.createDataFrame(rows, SCHEMA))
    assert out[0]["hourly_volatility_pct"] == pytest.approx(0.3)
    assert out[1]["hourly_volatility_pct"] is None


def test_null_prices_are_skipped_by_the_mean_and_bearish(spark):
    out = _signals(_prices(spark, [10.0, None, 14.0]))
    assert out[1]["moving_avg_7d_usd"] == 10.0
    assert out[1]["trend_signal"] == "Bearish"
    assert out[2]["moving_avg_7d_usd"] == 12.0
    # the change next to a NULL close is NULL and counts as no gain and no loss
    assert out[2]["rsi_14h"] == 100.0


def test_pairs_are_independent(spark):
    a = _prices(spark, [1.0, 2.0, 3.0], symbol="AAAUSDT")
    b = _prices(spark, [30.0, 20.0, 10.0], symbol="BBBUSDT")
    out = add_signals(a.unionByName(b)).where("symbol = 'BBBUSDT'").orderBy("price_timestamp").collect()
    assert [r["moving_avg_7d_usd"] for r in out] == pytest.approx([30, 25, 20])
    assert [r["rsi_14h"] for r in out] == [100.0, 0.0, 0.0]


def test_matches_plain_window_average(spark):
    rnd = random.Random(7)
    closes = [round(rnd.uniform(0.5, 900.0), rnd.choice([2, 4, 8])) for _ in range(600)]
    df = _prices(spark, closes)
    w = Window.partitionBy("symbol").orderBy("price_timestamp").rowsBetween(-167, 0)
    plain = df.withColumn("plain", F.avg("price_usd").over(w))
    got = add_signals(plain).orderBy("price_timestamp").collect()
    for r in got:
        assert math.isclose(r["moving_avg_7d_usd"], r["plain"], rel_tol=1e-12)
        if abs(r["price_usd"] - r["plain"]) > 1e-9 * r["plain"]:
            assert (r["trend_signal"] == "Bullish") == (r["price_usd"] > r["plain"])


def test_rsi_stays_in_range(spark):
    rnd = random.Random(11)
    closes = [round(rnd.uniform(1, 2), 4) for _ in range(300)]
    for r in _signals(_prices(spark, closes)):
        assert 0.0 <= r["rsi_14h"] <= 100.0


def test_fx_gap_keeps_candles_without_rate(spark):
    prices = spark.createDataFrame(
        [("AAAUSDT", dt.datetime(2025, 1, d, 5), 1.0, 1.0, 1.0, 2.0) for d in (1, 2, 3)],
        SCHEMA).withColumn("volume_crypto", F.lit(1.0))
    fx = spark.createDataFrame([(dt.date(2025, 1, 1), 1500.0, "NGN"), (dt.date(2025, 1, 3), 1510.0, "NGN")],
                               "fx_date date, usd_ngn_rate double, target_currency string")
    coins = spark.createDataFrame([("a", "Alpha", "AAAUSDT", 1, "a.png")],
                                  "coin_id string, coin_name string, symbol string, market_cap_rank int, image_url string")
    hourly = M.int_hourly_prices_converted(prices, fx, coins).orderBy("price_timestamp").collect()
    assert [r["price_ngn"] for r in hourly] == [3000.0, None, 3020.0]
    changes = M.fct_fx_rates(fx).orderBy("fx_date").collect()
    assert [r["rate_change"] for r in changes] == [None, 10.0]


def test_rank_flag_and_join_key(spark):
    coins = spark.createDataFrame(
        [("a", "Alpha", "AAA", "AAAUSDT", 5, "a", None), ("b", "Beta", "BBB", "BBBUSDT", 6, "b", None),
         ("c", "Gamma", "CCC", "CCCUSDT", None, "c", None)],
        "coin_id string, name string, symbol string, binance_symbol string, rank int, image_url string, updated_at timestamp_ntz")
    flags = {r["symbol"]: r["is_top_5"] for r in M.dim_coins(M.stg_coins(coins)).collect()}
    assert flags == {"AAAUSDT": True, "BBBUSDT": False, "CCCUSDT": False}
    prices = spark.createDataFrame([("AAAUSDT", T0, 1.0, 1.0, 1.0, 1.0), ("ZZZUSDT", T0, 1.0, 1.0, 1.0, 1.0)],
                                   SCHEMA).withColumn("volume_crypto", F.lit(1.0))
    fx = spark.createDataFrame([], "fx_date date, usd_ngn_rate double, target_currency string")
    names = {r["symbol"]: r["coin_name"] for r in
             M.int_hourly_prices_converted(prices, fx, M.stg_coins(coins)).collect()}
    assert names == {"AAAUSDT": "Alpha", "ZZZUSDT": None}


def test_daily_candles_by_hand(spark):
    rows = [("AAAUSDT", dt.datetime(2025, 1, 1, h), o, hi, lo, c) for h, o, hi, lo, c in
            [(0, None, 5.0, 1.0, 2.0), (5, 2.0, 9.0, 2.0, 3.0), (23, 3.0, 4.0, 0.5, None)]]
    rows.append(("AAAUSDT", dt.datetime(2025, 1, 2, 1), 7.0, 8.0, 6.0, 7.5))
    prices = spark.createDataFrame(rows, SCHEMA).withColumn("volume_crypto", F.lit(2.0))
    fx = spark.createDataFrame([(dt.date(2025, 1, 2), 1500.0, "NGN")],
                               "fx_date date, usd_ngn_rate double, target_currency string")
    coins = spark.createDataFrame([], "coin_id string, coin_name string, symbol string, market_cap_rank int, image_url string")
    out = [r.asDict() for r in M.daily_candles(M.int_hourly_prices_converted(prices, fx, coins))
           .orderBy("price_date").collect()]
    assert [(r["open_usd"], r["high_usd"], r["low_usd"], r["close_usd"], r["n_hours"], r["volume_crypto"])
            for r in out] == [(None, 9.0, 0.5, None, 3, 6.0), (7.0, 8.0, 6.0, 7.5, 1, 2.0)]
    assert [r["close_ngn"] for r in out] == [None, 11250.0]


def test_signals_since_equals_full_mart_with_gaps(spark):
    from tickforge.plans.signals import signals_since
    from tickforge.sources.schemas import RAW_FX_RATES, RAW_KLINES, TARGET_COINS
    rnd = random.Random(5)
    start = dt.datetime(2025, 1, 1)
    rows = []
    # AAA: dense; BBB: a 300-hour outage just before the range; CCC: short history
    for sym, hours in (("AAAUSDT", range(0, 900)),
                       ("BBBUSDT", [h for h in range(0, 900) if not 550 <= h < 850]),
                       ("CCCUSDT", range(860, 900))):
        for h in hours:
            c = round(rnd.uniform(1, 2), 4)
            rows.append((sym, start + dt.timedelta(hours=h), c, c + 0.1, c - 0.1, c, 1.0,
                         start + dt.timedelta(hours=h, minutes=59)))
    klines = spark.createDataFrame(rows, RAW_KLINES)
    fx = spark.createDataFrame([], RAW_FX_RATES)
    coins = spark.createDataFrame([], TARGET_COINS)
    since = start + dt.timedelta(hours=870)
    got = signals_since(klines, fx, coins, since=since)
    full = M.fct_crypto_signals(M.hourly_prices(klines, fx, coins)).where(
        F.col("price_timestamp") >= F.lit(since).cast("timestamp_ntz"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, full.collect()))
    assert got.count() == 90


def test_pair_summary_by_hand(spark):
    hours = [0, 1, 2, 20, 26, 27]
    closes = [10.0, 11.0, 8.0, 9.0, 12.0, None]
    rows = [("AAAUSDT", dt.datetime(2025, 1, 1) + dt.timedelta(hours=h), 1.0, c and c + 1, c and c - 1, c)
            for h, c in zip(hours, closes)]
    prices = spark.createDataFrame(rows, SCHEMA).withColumn("volume_crypto", F.lit(2.0))
    fx = spark.createDataFrame([], "fx_date date, usd_ngn_rate double, target_currency string")
    coins = spark.createDataFrame([], "coin_id string, coin_name string, symbol string, market_cap_rank int, image_url string")
    r = M.pair_summary_24h(M.int_hourly_prices_converted(prices, fx, coins)).first().asDict()
    # last hour is 27 (NULL close); the window is hours 4..27; 24 hours before is hour 3 -> close at hour 2
    assert r["last_price_timestamp"] == dt.datetime(2025, 1, 2, 3)
    assert r["last_price_usd"] is None and r["price_24h_ago_usd"] == 8.0
    assert r["change_24h_pct"] is None
    assert (r["high_24h_usd"], r["low_24h_usd"], r["volume_24h"], r["n_candles_24h"]) == (13.0, 8.0, 6.0, 3)


def test_pair_returns_by_hand(spark):
    rows = [("AAAUSDT", dt.datetime(2025, 1, 1, h), 1.0, 1.0, 1.0, c) for h, c in [(0, 10.0), (1, 11.0), (2, None), (3, 12.0)]]
    rows += [("AAAUSDT", dt.datetime(2025, 1, 2, 0), 1.0, 1.0, 1.0, 9.0)]
    prices = spark.createDataFrame(rows, SCHEMA).withColumn("volume_crypto", F.lit(1.0))
    out = [r.asDict() for r in M.pair_returns(prices).orderBy("price_date").collect()]
    assert out[0]["close_usd"] == 12.0 and out[0]["prev_close_usd"] is None and out[0]["daily_return"] is None
    assert out[0]["n_returns"] == 1 and out[0]["realized_volatility"] == pytest.approx(0.1)
    assert out[1]["prev_close_usd"] == 12.0 and out[1]["daily_return"] == pytest.approx(-0.25)
    assert out[1]["n_returns"] == 1 and out[1]["realized_volatility"] == pytest.approx(0.25)


@pytest.mark.parametrize("price", [2e-9, 3e-13, 2e11, 5e15])
def test_signals_hold_at_any_price(spark, price):
    rows = _signals(_prices(spark, [price * c for c in (10.0, 12.0, 11.0, 11.0, 14.0)]))
    assert [r["moving_avg_7d_usd"] / price for r in rows] == pytest.approx([10, 11, 11, 11, 11.6])
    assert [r["rsi_14h"] for r in rows] == pytest.approx([100, 100, 200 / 3, 200 / 3, 250 / 3])
    assert [r["trend_signal"] for r in rows] == ["Bearish", "Bullish", "Bearish", "Bearish", "Bullish"]


def test_long_history_of_high_prices(spark):
    df = (spark.range(10_000).select(F.lit("AAAUSDT").alias("symbol"),
                                     F.timestamp_seconds(F.col("id") * 3600).cast("timestamp_ntz").alias("price_timestamp"),
                                     *[F.lit(1e9).alias(c) for c in ("open_price", "high_price", "low_price", "price_usd")]))
    last = add_signals(df).agg(F.min("moving_avg_7d_usd"), F.max("moving_avg_7d_usd"), F.max("trend_signal")).first()
    assert tuple(last) == (1e9, 1e9, "Bearish")


def test_hourly_model_joins_rate_and_coin(spark):
    """One candle with and one without a rate and a coin, worked out by hand."""
    klines = spark.createDataFrame(
        [("AAAUSDT", T0, 1.0, 3.0, 1.0, 2.0, 5.0, T0), ("BBBUSDT", T0 + dt.timedelta(days=1), 1.0, 1.0, 1.0, 4.0, 1.0, T0)],
        "symbol string, open_time timestamp_ntz, open double, high double, low double, close double, volume double, "
        "close_time timestamp_ntz")
    fx = spark.createDataFrame([(T0.date(), "USD", "NGN", 1500.0, T0)],
                               "date date, base_currency string, target_currency string, rate double, loaded_at timestamp_ntz")
    coins = spark.createDataFrame([("a", "Alpha", "AAA", "AAAUSDT", 3, None, T0)],
                                  "coin_id string, name string, symbol string, binance_symbol string, rank int, "
                                  "image_url string, updated_at timestamp_ntz")
    hourly = M.hourly_prices(klines, fx, coins)
    found = {r["symbol"]: (r["coin_name"], r["usd_ngn_rate"], r["price_ngn"]) for r in hourly.collect()}
    assert found == {"AAAUSDT": ("Alpha", 1500.0, 3000.0), "BBBUSDT": (None, None, None)}
    history = {r["symbol"]: (r["high_ngn"], r["low_ngn"]) for r in M.fct_price_history(hourly).collect()}
    assert history == {"AAAUSDT": (4500.0, 1500.0), "BBBUSDT": (None, None)}
