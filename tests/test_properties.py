"""Randomised checks against brute-force Python, across input orders and partitionings."""

import datetime as dt
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tickforge.operators.candles import hourly_candles_from_ticks
from tickforge.operators.indicators import add_signals
from tickforge.sources.schemas import TICKS

T0 = dt.datetime(2026, 3, 4)
SCHEMA = ("symbol string, price_timestamp timestamp_ntz, open_price double, high_price double, "
          "low_price double, price_usd double")
SLOW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

prices = st.one_of(st.none(), st.decimals(min_value="0.01", max_value="900", places=4))


def _brute_signals(closes):
    """Exact rational indicators for one pair, straight from the definitions."""
    out = []
    for i, c in enumerate(closes):
        frame = [x for x in closes[max(0, i - 167):i + 1] if x is not None]
        mean = sum(frame, Fraction(0)) / len(frame) if frame else None
        gains, losses = [], []
        for j in range(max(0, i - 13), i + 1):
            prev = closes[j - 1] if j > 0 else None
            change = None if prev is None or closes[j] is None else closes[j] - prev
            gains.append(change if change is not None and change > 0 else 0)
            losses.append(-change if change is not None and change < 0 else 0)
        g, l = sum(gains), sum(losses)
        rsi = 100.0 if l == 0 else 100.0 - 100.0 / (1.0 + float(Fraction(g) / Fraction(l)))
        trend = "Bullish" if c is not None and mean is not None and c > mean else "Bearish"
        out.append((None if mean is None else float(mean), rsi, trend))
    return out


@SLOW
@given(closes=st.lists(prices, min_size=1, max_size=400), parts=st.integers(1, 6))
def test_signals_match_exact_arithmetic(spark, closes, parts):
    exact = [None if c is None else Fraction(c) for c in closes]
    rows = [("AAAUSDT", T0 + dt.timedelta(hours=i), 1.0, 2.0, 0.5, None if c is None else float(c))
            for i, c in enumerate(closes)]
    rows.reverse()
    df = spark.createDataFrame(rows, SCHEMA).repartition(parts)
    got = add_signals(df).orderBy("price_timestamp").collect()
    for r, (mean, rsi, trend) in zip(got, _brute_signals(exact)):
        if mean is None:
            assert r["moving_avg_7d_usd"] is None
        else:
            assert abs(r["moving_avg_7d_usd"] - mean) <= 1e-12 * max(1.0, abs(mean))
        assert abs(r["rsi_14h"] - rsi) <= 1e-9
        assert r["trend_signal"] == trend


trade = st.tuples(st.integers(0, 40), st.sampled_from(["AAAUSDT", "BBBUSDT", "aaausdt"]),
                  st.integers(0, 3 * 3600 * 1000), st.one_of(st.none(), st.integers(1, 10_000)),
                  st.one_of(st.none(), st.integers(1, 500)))


def _brute_candles(rows):
    first = {}
    for tid, sym, ts, price, qty, _, _ in rows:
        if price is not None and qty is not None:
            first[tid] = min(first.get(tid, (ts, sym, price, qty)), (ts, sym, price, qty))
    bars = {}
    for tid, (ts, sym, price, qty) in first.items():
        hour = ts.replace(minute=0, second=0, microsecond=0)
        bars.setdefault((sym, hour), []).append((ts, tid, price, qty))
    out = {}
    for key, ts_rows in bars.items():
        ts_rows.sort()
        out[key] = (ts_rows[0][2], max(r[2] for r in ts_rows), min(r[2] for r in ts_rows),
                    ts_rows[-1][2], float(sum(Fraction(r[3]).limit_denominator(10**12) for r in ts_rows)))
    return out


@SLOW
@given(trades=st.lists(trade, min_size=1, max_size=60), copies=st.lists(st.integers(0, 59), max_size=20),
       parts=st.integers(1, 5))
def test_candles_match_brute_force(spark, trades, copies, parts):
    rows = []
    for tid, sym, ms, cents, qty in trades:
        ts = T0 + dt.timedelta(milliseconds=ms)
        rows.append((tid, sym, ts, None if cents is None else cents / 100,
                     None if qty is None else qty / 1000, False, ts + dt.timedelta(seconds=1)))
    for i in copies:
        if i < len(rows):
            r = rows[i]
            rows.append(r)  # exact copy
            rows.append(r[:6] + (r[6] + dt.timedelta(minutes=5),))  # later redelivery
    df = spark.createDataFrame(list(reversed(rows)), TICKS).repartition(parts)
    got = {(r["symbol"], r["open_time"]): (r["open"], r["high"], r["low"], r["close"], r["volume"])
           for r in hourly_candles_from_ticks(df).collect()}
    want = _brute_candles(rows)
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k][:4] == v[:4]
        assert abs(got[k][4] - v[4]) <= 1e-12 * max(1.0, v[4])
