"""Decoders on small landed rows built here, including malformed bodies."""

import datetime as dt
import json

from tickforge.sources import payloads as P
from tickforge.sources.schemas import FX_RESPONSES, KLINE_PAGES, MARKET_RESPONSES

FETCHED = dt.datetime(2026, 3, 1, 12, 0)
# All payloads below are made up for the tests; several are deliberately corrupted
# (bad numbers, HTML error pages, truncated candles) to exercise the rejects.


def _candle(open_ms, close="11", vol="5"):
    return [open_ms, "10", "12", "9", close, vol, open_ms + 3_599_999, "55", 3, "2", "22", "0"]


def _pages(spark, rows):
    full = [(pid, sym, 0, dt.date(2026, 3, 1), status, FETCHED, body) for pid, sym, status, body in rows]
    return spark.createDataFrame(full, KLINE_PAGES)


def test_candle_page_decoding_and_rejects(spark):
    good = json.dumps([_candle(1735689600000), _candle(1735693200000)])
    bad_values = ["x", "", "1.2.3", "--", "1,5"]
    rows = [(1, "AAAUSDT", 200, good), (2, "AAAUSDT", 200, "[]"),
            (3, "BBBUSDT", 429, '{"code":-1003,"msg":"too many requests"}'),
            (4, "BBBUSDT", 200, "<html>oops</html>"),
            (5, "CCCUSDT", 200, json.dumps([[1735689600000, "1", "2"]])),
            (6, "CCCUSDT", 200, json.dumps([[1.5, "1", "2", "1", "1", "1", 2]]))]
    for i, v in enumerate(bad_values):
        rows.append((10 + i, "DDDUSDT", 200, json.dumps([_candle(1735689600000), _candle(1735693200000, close=v)])))
    pages = _pages(spark, rows)
    decoded = P.decode_kline_pages(pages).orderBy("page_id", "position").collect()
    assert [(r["page_id"], r["position"]) for r in decoded] == [(1, 0), (1, 1)]
    first = decoded[0]
    assert first["open_time"] == dt.datetime(2025, 1, 1, 0, 0)
    assert first["close_time"] == dt.datetime(2025, 1, 1, 0, 59, 59, 999000)
    assert (first["open"], first["high"], first["low"], first["close"], first["volume"]) == (10, 12, 9, 11, 5)
    rejected = {r["page_id"]: r["reason"] for r in P.rejected_kline_pages(pages).collect()}
    expected = {3: "http_error", 4: "unparseable", 5: "unparseable", 6: "unparseable"}
    expected.update({10 + i: "unparseable" for i in range(len(bad_values))})
    assert rejected == expected


def _fx(spark, rows):
    full = [(rid, kind, day, status, FETCHED, body) for rid, kind, day, status, body in rows]
    return spark.createDataFrame(full, FX_RESPONSES)


def test_fx_spot_and_archive(spark):
    d = dt.date(2026, 3, 1)
    spot_ok = json.dumps({"Realtime Currency Exchange Rate": {"1. From_Currency Code": "USD",
                                                               "5. Exchange Rate": "1500.25"}})
    spot_zero = json.dumps({"Realtime Currency Exchange Rate": {"5. Exchange Rate": "0"}})
    rows = [(1, "spot", d, 200, spot_ok), (2, "spot", d, 200, '{"Note":"limit"}'),
            (3, "spot", d, 200, '{"Information":"allowance used"}'),
            (4, "spot", d, 200, '{"Error Message":"bad key"}'), (5, "spot", d, 200, spot_zero),
            (6, "spot", d, 500, spot_ok),
            (10, "archive", d, 200, json.dumps({"date": "2020-01-01", "usd": {"ngn": 1499.5, "eur": 0.9}})),
            (11, "archive", d, 200, json.dumps({"date": "2026-03-01", "usd": {"ngn": 0}})),
            (12, "archive", d, 200, json.dumps({"date": "2026-03-01", "usd": {"eur": 0.9}})),
            (13, "archive", d, 404, "<html><body>Not Found</body></html>"),
            (14, "archive", d, 200, json.dumps({"usd": {"ngn": None}}))]
    fx = _fx(spark, rows)
    spot = {r["response_id"]: r["rate"] for r in P.decode_fx_spot(fx).collect()}
    assert spot == {1: 1500.25, 5: 0.0}
    arc = P.decode_fx_archive(fx).collect()
    assert [(r["response_id"], r["date"], r["rate"]) for r in arc] == [(10, d, 1499.5)]
    reasons = {r["response_id"]: r["reason"] for r in P.rejected_fx_responses(fx).collect()}
    assert reasons == {2: "rate_limited", 3: "rate_limited", 4: "no_rate", 6: "http_error",
                       11: "zero_rate", 12: "no_rate", 13: "http_error", 14: "no_rate"}


def _market(spark, rows):
    return spark.createDataFrame(rows, MARKET_RESPONSES)


def test_exchange_info_and_tradable_pairs(spark):
    old = json.dumps({"symbols": [{"symbol": "OLDUSDT", "status": "TRADING", "quoteAsset": "USDT"}]})
    new = json.dumps({"timezone": "UTC", "symbols": [
        {"symbol": "AAAUSDT", "status": "TRADING", "quoteAsset": "USDT"},
        {"symbol": "BBBUSDT", "status": "BREAK", "quoteAsset": "USDT"},
        {"symbol": "CCCBTC", "status": "TRADING", "quoteAsset": "BTC"},
        {"symbol": "dddusdt", "status": "TRADING", "quoteAsset": "USDT"},
        {"status": "TRADING", "quoteAsset": "USDT"}]})
    rows = [(1, "exchange_info", 200, FETCHED, old),
            (2, "exchange_info", 200, FETCHED + dt.timedelta(hours=1), new),
            (3, "exchange_info", 500, FETCHED + dt.timedelta(hours=2), "oops")]
    responses = _market(spark, rows)
    decoded = P.decode_exchange_info(responses).where("response_id = 2").orderBy("position").collect()
    assert [r["symbol"] for r in decoded] == ["AAAUSDT", "BBBUSDT", "CCCBTC", "dddusdt", None]
    assert sorted(r["symbol"] for r in P.tradable_pairs(responses).collect()) == ["AAAUSDT", "dddusdt"]


def test_market_listing_keeps_order_and_shared_tickers(spark):
    coins = [{"id": "alpha", "symbol": "aaa", "name": "Alpha", "image": "a.png", "market_cap_rank": 1},
             {"id": "alpha-wrapped", "symbol": "aaa", "name": "Wrapped Alpha", "image": "w.png",
              "market_cap_rank": None},
             {"id": "beta", "symbol": "bbb", "name": "Beta ", "image": "b.png"}]
    responses = _market(spark, [(1, "market_listing", 200, FETCHED, json.dumps(coins)),
                                (2, "market_listing", 429, FETCHED, '{"status": {"error_code": 429}}')])
    rows = P.decode_market_listing(responses).orderBy("position").collect()
    assert [(r["position"], r["symbol"], r["binance_symbol"], r["rank"]) for r in rows] == [
        (0, "AAA", "AAAUSDT", 1), (1, "AAA", "AAAUSDT", None), (2, "BBB", "BBBUSDT", None)]
    assert rows[2]["name"] == "Beta "
    assert {r["updated_at"] for r in rows} == {FETCHED}


def test_bad_times_and_trailing_text_reject_only_their_page(spark):
    """Deliberately corrupted pages beside a good one."""
    good = '[[0,"1","1","1","1","1",3599999]]'
    bodies = [good, good.replace("[[0,", "[[12345678901234567890,"), good + " trailing", "[] x", good + good, " [ ] "]
    pages = spark.createDataFrame([(i, "AAAUSDT", 0, dt.date(2025, 1, 1), 200, dt.datetime(2025, 1, 1), body)
                                   for i, body in enumerate(bodies)], KLINE_PAGES)
    assert [r["page_id"] for r in P.decode_kline_pages(pages).collect()] == [0]
    assert sorted(r["page_id"] for r in P.rejected_kline_pages(pages).collect()) == [1, 2, 3, 4]
