"""Plan shape: built-in expressions only, broadcast dimension joins, one candle shuffle."""

import os
import re

import pytest

from tickforge import jobs

DATA = f"{os.environ['TEST_DATA_DIR']}/sf0.01"


def _formatted(df) -> str:
    import contextlib
    import io
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", ["fct_crypto_signals", "int_hourly_prices_converted", "signals_from_ticks",
                                  "hourly_candles_from_ticks", "decode_kline_pages", "quality_report",
                                  "duplicate_candle_keys", "hourly_gaps", "candle_backlog"])
def test_no_python_in_the_plan(spark, name):
    text = _formatted(getattr(jobs, name)(spark, DATA))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in text


def _nodes(text: str) -> list[tuple[str, str]]:
    """(name, details) of every node in the formatted plan."""
    blocks = re.split(r"\n(?=\(\d+\) )", text.split("\n\n", 1)[1])
    out = []
    for b in blocks:
        m = re.match(r"\((\d+)\) (\S+)", b.strip())
        if m:
            out.append((m.group(2), b))
    return out


def test_signal_mart_collapses_copies_before_shuffling(spark):
    from tickforge.plans import models as M
    text = _formatted(M.fct_crypto_signals(jobs.int_hourly_prices_converted(spark, DATA)))
    nodes = _nodes(text)
    candle_exchanges = [b for n, b in nodes if n == "Exchange" and "price_timestamp" in b]
    assert len(candle_exchanges) == 2, text
    # first: copies and versions cut to one per key in every task, then shuffled by key
    assert "hashpartitioning(symbol#" in candle_exchanges[0]
    assert re.search(r"hashpartitioning\(symbol#\d+, price_timestamp#\d+", candle_exchanges[0])
    limits = [b for n, b in nodes if n == "WindowGroupLimit"]
    assert any(b.rstrip().endswith("Partial") for b in limits)
    # second: deduplicated rows by pair for all signal windows, sorted by time, then twice within blocks of a frame's length
    assert re.search(r"hashpartitioning\(symbol#\d+, \d+\)", candle_exchanges[1])
    window_sorts = [b for n, b in nodes if n == "Sort" and "price_timestamp#" in b
                    and "close_time" not in b.split("Arguments")[1]]
    assert len(window_sorts) == 3, text
    frames = [int(rows) for rows in re.findall(r"specifiedwindowframe\(RowFrame, -(\d+), currentrow", text)]
    assert max(frames) < 14, "no window sums more rows anew for each row than the shortest frame needs"
    assert len([n for n, _ in nodes if n == "BroadcastHashJoin"]) == 2
    assert "SortMergeJoin" not in text


def test_candle_scan_prunes_columns_and_pushes_filters(spark):
    df = jobs.signals_since(spark, DATA)
    text = _formatted(df)
    assert "PushedFilters: [IsNotNull(open_time), GreaterThanOrEqual(open_time," in text
    high_water = _formatted(jobs.high_water_mark(spark, DATA))
    assert "ReadSchema: struct<symbol:string,open_time:timestamp_ntz>" in high_water


def test_candle_sync_limits_each_pair_before_its_shuffle(spark):
    from tickforge.operators import incremental as inc
    from tickforge.sources.tables import scan_source
    candidates = inc.candidate_candles(scan_source(spark, DATA, "target_coins"),
                                       scan_source(spark, DATA, "raw_klines"),
                                       scan_source(spark, DATA, "kline_pages"))
    text = _formatted(inc.candles_to_load(candidates))
    nodes = _nodes(text)
    limits = [b for n, b in nodes if n == "WindowGroupLimit"]
    assert any("1000, Partial" in b for b in limits), text
    assert any("1, Partial" in b for b in limits), text


def test_trade_candles_pre_aggregate_before_each_shuffle(spark):
    text = _formatted(jobs.hourly_candles_from_ticks(spark, DATA))
    nodes = _nodes(text)
    order = [n for n, _ in nodes]
    exchanges = [i for i, n in enumerate(order) if n == "Exchange"]
    assert len(exchanges) == 2, text
    partials = [b for n, b in nodes if n in ("SortAggregate", "HashAggregate") and "partial_" in b]
    assert any("partial_min(struct(ts" in b for b in partials)
    assert any("partial_min_by(price" in b for b in partials)
