"""Universe refresh, FX sync and candle sync on small tables built here."""

import datetime as dt
import json


from tickforge.operators import incremental as inc
from tickforge.operators import universe as uni
from tickforge.plans import loader
from tickforge.plans.stored_tables import open_store
from tickforge.sources.payloads import decode_market_listing
from tickforge.sources.schemas import (FX_RESPONSES, KLINE_PAGES, MARKET_RESPONSES, RAW_FX_RATES,
                                       RAW_KLINES, TARGET_COINS)

NOW = dt.datetime(2026, 4, 2, 0, 0)
# Coins, listings, rates and pages here are made up for the tests; one page is
# deliberately corrupted (a price of "x") to check whole-page rejection.


def _exchange(symbols):
    return json.dumps({"symbols": [{"symbol": s, "status": "TRADING", "quoteAsset": "USDT"} for s in symbols]})


def _listing(tickers):
    return json.dumps([{"id": t.lower(), "symbol": t.lower(), "name": t.title(), "image": f"{t}.png",
                        "market_cap_rank": i + 1} for i, t in enumerate(tickers)])


def _responses(spark, tradable, tickers):
    t = dt.datetime(2026, 4, 1, 12, 0)
    return spark.createDataFrame([(1, "exchange_info", 200, t, _exchange(tradable)),
                                  (2, "market_listing", 200, t, _listing(tickers))], MARKET_RESPONSES)


def _store(spark, root, **tables):
    store = open_store(spark, root)
    for name, rows in tables.items():
        store.replace(name, rows)
    return store


def _coins(spark, rows):
    return spark.createDataFrame(rows, TARGET_COINS)


def test_refresh_gate(spark):
    now = dt.datetime(2026, 4, 1, 0, 0)
    young = _coins(spark, [("a", "A", "A", "AUSDT", 1, "a", now - dt.timedelta(hours=22, minutes=59, seconds=59))])
    old = _coins(spark, [("a", "A", "A", "AUSDT", 1, "a", now - dt.timedelta(hours=23))])
    empty = _coins(spark, [])
    assert uni.refresh_due(young, now).first()["is_due"] is False
    assert uni.refresh_due(old, now).first()["is_due"] is True
    row = uni.refresh_due(empty, now).first()
    assert row["is_due"] is True and row["last_updated"] is None


def test_selection_order_and_shared_ticker(spark):
    tickers = [f"C{i:02d}" for i in range(26)]
    only_last = _responses(spark, ["C25USDT"], tickers)
    assert uni.select_top_coins(only_last).count() == 0
    shared = spark.createDataFrame([
        (1, "exchange_info", 200, NOW, _exchange(["AAAUSDT", "BBBUSDT"])),
        (2, "market_listing", 200, NOW, json.dumps([
            {"id": "first", "symbol": "aaa", "name": "First", "image": "1", "market_cap_rank": 9},
            {"id": "second", "symbol": "AAA", "name": "Second", "image": "2", "market_cap_rank": 1},
            {"id": "b", "symbol": "bbb", "name": "B", "image": "3", "market_cap_rank": 2}]))],
        MARKET_RESPONSES)
    rows = uni.select_top_coins(shared).orderBy("position").collect()
    assert [(r["coin_id"], r["binance_symbol"], r["position"]) for r in rows] == [
        ("first", "AAAUSDT", 0), ("b", "BBBUSDT", 2)]


def test_universe_only_grows(spark, scratch):
    stale = NOW - dt.timedelta(days=2)
    stored = _coins(spark, [("a", "A", "A", "AUSDT", 1, "a", stale), ("b", "B", "B", "BUSDT", 2, "b", stale)])
    responses = _responses(spark, ["BUSDT", "CUSDT"], ["B", "C"])
    store = _store(spark, scratch, target_coins=stored)
    loader.refresh_universe(store, responses, NOW)
    out = {r["binance_symbol"]: r for r in store.read("target_coins").collect()}
    assert set(out) == {"AUSDT", "BUSDT", "CUSDT"}
    assert out["AUSDT"]["updated_at"] == stale and out["AUSDT"]["rank"] == 1
    assert out["BUSDT"]["updated_at"] == NOW and out["CUSDT"]["updated_at"] == NOW
    changes = {r["binance_symbol"]: r["change"] for r in uni.universe_changes(stored, responses, NOW).collect()}
    assert changes == {"AUSDT": "kept", "BUSDT": "replaced", "CUSDT": "added"}


def test_refresh_skipped_when_young(spark, scratch):
    stored = _coins(spark, [("a", "A", "A", "AUSDT", 1, "a", NOW - dt.timedelta(hours=1))])
    responses = _responses(spark, ["BUSDT"], ["B"])
    store = _store(spark, scratch, target_coins=stored)
    assert loader.refresh_universe(store, responses, NOW) is None
    assert [r["binance_symbol"] for r in store.read("target_coins").collect()] == ["AUSDT"]


def test_backfill_range(spark):
    d1 = dt.date(2025, 1, 1)
    fx = spark.createDataFrame([(d1 + dt.timedelta(days=1), "USD", "NGN", 0.0, dt.datetime(2025, 1, 2))],
                               RAW_FX_RATES)
    days = [r["date"] for r in inc.missing_fx_dates(spark, fx, d1, d1 + dt.timedelta(days=3)).orderBy("date").collect()]
    assert days == [d1, d1 + dt.timedelta(days=2)]
    assert inc.missing_fx_dates(spark, fx, d1, d1).count() == 0


def test_fx_sync_prefers_latest_response_and_skips_stored_days(spark, scratch):
    today = dt.date(2025, 1, 4)
    stored = spark.createDataFrame([(dt.date(2025, 1, 2), "USD", "NGN", 0.0, dt.datetime(2025, 1, 2))],
                                   RAW_FX_RATES)
    arc = lambda v: json.dumps({"usd": {"ngn": v}})
    spot = json.dumps({"Realtime Currency Exchange Rate": {"5. Exchange Rate": "1600.5"}})
    responses = spark.createDataFrame([
        (1, "archive", dt.date(2025, 1, 1), 200, dt.datetime(2025, 1, 5, 1), arc(1500.0)),
        (2, "archive", dt.date(2025, 1, 1), 200, dt.datetime(2025, 1, 5, 2), arc(1501.0)),
        (3, "archive", dt.date(2025, 1, 2), 200, dt.datetime(2025, 1, 5, 2), arc(1502.0)),
        (4, "archive", dt.date(2025, 1, 3), 200, dt.datetime(2025, 1, 5, 2), arc(0)),
        (5, "spot", today, 200, dt.datetime(2025, 1, 4, 3), spot),
        (6, "spot", today, 200, dt.datetime(2025, 1, 4, 4), '{"Note": "limit"}')], FX_RESPONSES)
    store = _store(spark, scratch, raw_fx_rates=stored)
    rows = loader.sync_fx(store, responses, dt.date(2025, 1, 1), today)
    got = {r["date"]: r["rate"] for r in rows.collect()}
    assert got == {dt.date(2025, 1, 1): 1501.0, today: 1600.5}
    after = {r["date"]: r["rate"] for r in store.read("raw_fx_rates").collect()}
    assert after == {dt.date(2025, 1, 1): 1501.0, dt.date(2025, 1, 2): 0.0, today: 1600.5}


def _page(pid, sym, start_ms, opens, fetched, close="11"):
    body = json.dumps([[o, "10", "12", "9", close, "5", o + 3_599_999, "1", 1, "1", "1", "0"] for o in opens])
    return (pid, sym, start_ms, dt.date(2025, 1, 1), 200, fetched, body)


def test_cursor_is_independent_of_session_zone(spark):
    klines = spark.createDataFrame([("AAAUSDT", dt.datetime(2025, 1, 1), 1.0, 1.0, 1.0, 1.0, 1.0,
                                     dt.datetime(2025, 1, 1, 0, 59, 59, 999000)),
                                    ("DSTUSDT", dt.datetime(2025, 3, 9, 2, 30), 1.0, 1.0, 1.0, 1.0, 1.0,
                                     dt.datetime(2025, 3, 9, 2, 59, 59, 999000))], RAW_KLINES)
    coins = _coins(spark, [("a", "A", "AAA", "AAAUSDT", 1, "a", NOW), ("n", "N", "NEW", "NEWUSDT", 2, "n", NOW),
                           ("d", "D", "DST", "DSTUSDT", 3, "d", NOW)])
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = {r["symbol"]: (r["start_ms"], r["has_candles"]) for r in inc.resume_cursors(coins, klines).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == {"AAAUSDT": (1735689600001, True), "NEWUSDT": (1735689600000, False),
                   "DSTUSDT": (1741487400001, True)}


def test_page_limit_and_bad_page(spark, scratch):
    hour = 3_600_000
    start = 1735689600000
    coins = _coins(spark, [("a", "A", "AAA", "AAAUSDT", 1, "a", NOW), ("b", "B", "BBB", "BBBUSDT", 2, "b", NOW)])
    klines = spark.createDataFrame([], RAW_KLINES)
    t = dt.datetime(2026, 3, 1)
    pages = spark.createDataFrame([
        _page(1, "AAAUSDT", start, [start + i * hour for i in range(1000)], t),
        _page(2, "AAAUSDT", start, [start + (1000 + i) * hour for i in range(1)], t),
        _page(3, "BBBUSDT", start, [start, start + hour], t, close="x"),
        _page(4, "BBBUSDT", start, [start + 5 * hour], t),
        _page(5, "ZZZUSDT", start, [start], t)], KLINE_PAGES)
    store = _store(spark, scratch, target_coins=coins)
    landed = loader.parse_pages(store, pages)
    first = loader.sync_candles(store, landed, page_limit=1000)
    counts = {r["symbol"]: (r["n_rows"], r["n_rejected_pages"]) for r in first.summary.collect()}
    assert counts == {"AAAUSDT": (1000, 0), "BBBUSDT": (1, 1)}
    assert [r["page_id"] for r in store.read("rejected_kline_pages").collect()] == [3]
    backlog = {r["symbol"]: r for r in inc.candle_backlog(inc.candidate_candles(coins, klines, pages)).collect()}
    assert backlog["AAAUSDT"]["n_left"] == 1
    assert backlog["AAAUSDT"]["next_open_time"] == dt.datetime(2025, 1, 1) + dt.timedelta(hours=1000)
    assert backlog["BBBUSDT"]["next_open_time"] is None
    second = loader.sync_candles(store, landed, page_limit=1000)
    counts = {r["symbol"]: r["n_rows"] for r in second.summary.collect()}
    assert counts == {"AAAUSDT": 1, "BBBUSDT": 0}


def test_later_page_wins_for_a_repeated_key(spark, scratch):
    start = 1735689600000
    coins = _coins(spark, [("a", "A", "AAA", "AAAUSDT", 1, "a", NOW)])
    pages = spark.createDataFrame([
        _page(1, "AAAUSDT", start, [start], dt.datetime(2026, 3, 1), close="11"),
        _page(2, "AAAUSDT", start, [start], dt.datetime(2026, 3, 2), close="13")], KLINE_PAGES)
    store = _store(spark, scratch, target_coins=coins)
    rows = loader.sync_candles(store, loader.parse_pages(store, pages)).loaded.collect()
    assert [(r["close"]) for r in rows] == [13.0]


def test_coin_history_matches_plain_grouping(spark, odd):
    """All landed listings, and made-up ones in which a coin changes, is left out, returns and is listed twice."""
    times = [dt.datetime(2026, 5, day) for day in (1, 2, 3, 4, 5)]
    listings = [["A", "B"], ["B", "A"], ["B"], ["A", "B", "A"], ["A"]]
    made_up = spark.createDataFrame([(9_000 + i, "market_listing", 200, at, _listing(tickers))
                                     for i, (at, tickers) in enumerate(zip(times, listings))], MARKET_RESPONSES)
    stored = spark.read.schema(MARKET_RESPONSES).parquet(f"{odd}/market_responses.parquet")
    responses = stored.unionByName(made_up)
    entries = {}
    for row in decode_market_listing(responses).orderBy("position").collect():
        if row["coin_id"] is not None:
            entries.setdefault(row["coin_id"], {}).setdefault((row["updated_at"], row["response_id"]),
                                                              (row["name"], row["binance_symbol"], row["rank"]))
    expected = set()
    for coin, listed in entries.items():
        runs = []
        for (at, _), values in sorted(listed.items()):
            if runs and runs[-1][0] == values:
                runs[-1][1] += 1
            else:
                runs.append([values, 1, at])
        ends = [run[2] for run in runs[1:]] + [None]
        expected |= {(coin, i, *values, count, start, end) for i, ((values, count, start), end) in enumerate(zip(runs, ends), 1)}
    got = list(map(tuple, uni.coin_history(responses).collect()))
    assert len(got) == len(expected) and set(got) == expected
    assert [row[1:5] for row in sorted(got) if row[0] == "a"] == [(1, "A", "AUSDT", 1), (2, "A", "AUSDT", 2), (3, "A", "AUSDT", 1)]
