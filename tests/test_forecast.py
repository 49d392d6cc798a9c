"""Volatility forecasts: which rows they cover, what they may depend on, and how good they are."""

import datetime as dt
import statistics
from collections import defaultdict

import pytest

from tickforge import jobs
from tickforge.plans.forecast import fit_volatility, forecast_volatility, held_out_error, volatility_features
from tickforge.plans.models import fct_crypto_signals

SIGNALS = "symbol string, price_timestamp timestamp_ntz, hourly_volatility_pct double"
START = dt.datetime(2025, 1, 1)


@pytest.mark.parametrize("tables", ["odd", "sf001"])
def test_held_out_rows_and_error(spark, tables, request):
    folder = request.getfixturevalue(tables)
    pairs = defaultdict(list)
    for row in fct_crypto_signals(jobs.int_hourly_prices_converted(spark, folder)).collect():
        if row["hourly_volatility_pct"] is not None:
            pairs[row["symbol"]].append((row["price_timestamp"], row["hourly_volatility_pct"]))
    expected, training = {}, []
    for symbol, rows in pairs.items():
        rows.sort()
        for k, (time, actual) in enumerate(rows, 1):
            if 5 * k > 4 * len(rows):
                expected[symbol, time] = actual
            else:
                training.append(actual)
        expected[symbol, rows[-1][0] + dt.timedelta(hours=1)] = None
    got = jobs.forecast_volatility(spark, folder).collect()
    assert len(got) == len(expected) and {(r.symbol, r.price_timestamp): r.actual for r in got} == expected
    assert all(r.forecast >= 0 for r in got)
    constant = statistics.median(training)
    held_out = [r for r in got if r.actual is not None]
    assert sum(abs(r.forecast - r.actual) for r in held_out) <= 0.9 * sum(abs(constant - r.actual) for r in held_out)


def _forecasts(rows, spark, path):
    features = volatility_features(spark.createDataFrame(rows, SIGNALS))
    forecasts = forecast_volatility(features, fit_volatility(features, path))
    return {(r.symbol, r.price_timestamp): r.forecast for r in forecasts.collect()}, held_out_error(features, forecasts).first()


def test_later_rows_and_other_pairs_do_not_count(spark, scratch):
    rows = [(f"P{pair}", START + dt.timedelta(hours=i), pair + i % 7 / 10) for pair in range(3) for i in range(100)]
    before, error = _forecasts(rows, spark, f"{scratch}/before")
    assert error.n_rows == 60 and error.forecast_error < error.constant_error
    changed = [(s, t, v * 50 if s == "P1" and t >= START + dt.timedelta(hours=90) else v) for s, t, v in rows]
    after, _ = _forecasts(changed, spark, f"{scratch}/after")
    differ = {key for key in before if before[key] != pytest.approx(after[key], rel=1e-9)}
    assert differ == {("P1", START + dt.timedelta(hours=i)) for i in range(91, 101)}


@pytest.mark.parametrize("length", [1, 2])
def test_pairs_with_hardly_any_rows(spark, scratch, length):
    """One row is held out with nothing before it; values that are not finite, and NULLs, do not spread."""
    rows = [(f"P{pair}", START + dt.timedelta(hours=i), 0.5) for pair in range(3) for i in range(length)]
    found, _ = _forecasts([*rows, ("INF", START, float("inf")), ("NAN", START, float("nan")), ("NULL", START, None)],
                          spark, f"{scratch}/model")
    assert len(found) == 3 * 2 + 2 * 2 and all(0 <= forecast <= 0.5 + 1e-9 for forecast in found.values())
