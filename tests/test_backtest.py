"""The trend label's backtest against a plain walk along each pair's prices."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from tickforge import jobs
from tickforge.plans.models import fct_crypto_signals
from tickforge.plans.signals import backtest_trend_signal


def _walk(rows):
    """n_steps, n_held, n_entries, strategy growth, hold growth and trough ratio, step by step."""
    value = peak = trough = 1.0
    held = entries = 0
    before = False
    for (price, trend), (following, _) in zip(rows, rows[1:]):
        holds = trend == "Bullish"
        if holds:
            value *= following / price
            held += 1
            entries += not before
        before = holds
        peak = max(peak, value)
        trough = min(trough, value / peak)
    return len(rows) - 1, held, entries, value, rows[-1][0] / rows[0][0], trough


def _check(signals):
    pairs = defaultdict(list)
    for row in signals.orderBy("symbol", "price_timestamp").collect():
        if row["price_usd"] is not None and row["price_usd"] > 0:
            pairs[row["symbol"]].append((row["price_usd"], row["trend_signal"]))
    got = {row["symbol"]: tuple(row)[1:] for row in backtest_trend_signal(signals).collect()}
    assert got.keys() == pairs.keys()
    for symbol, rows in pairs.items():
        assert got[symbol] == pytest.approx(_walk(rows), rel=1e-9), symbol


def test_stored_history(spark, odd):
    _check(fct_crypto_signals(jobs.int_hourly_prices_converted(spark, odd)))


def test_single_rows_gaps_and_prices_that_do_not_count(spark):
    draw = random.Random(5)
    start = dt.datetime(2025, 1, 1)
    rows = [(f"P{pair}", start + dt.timedelta(hours=3 * i), draw.choice([None, 0.0, 1.0, 2.5, 7.0]), draw.choice(["Bullish", "Bearish"]))
            for pair in range(12) for i in range(pair * 3)] + [("ONE", start, 2.0, "Bullish"), ("NONE", start, None, "Bearish")]
    _check(spark.createDataFrame(rows, "symbol string, price_timestamp timestamp_ntz, price_usd double, trend_signal string"))
