"""Decoders for landed API responses: exchange info, market listings, FX and candle pages.

Each landed table holds one response per row (``body`` plus request metadata).
Bodies are parsed with ``from_json`` against a declared schema; untrusted
numbers are validated as text before they are typed, so a bad value never
raises under ANSI mode. Every decoder has a matching quarantine list that
tells which rows gave nothing and why.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickforge import settings
from tickforge.functions import (
    epoch_ms_to_timestamp,
    is_integer_text,
    is_plain_decimal,
    pair_symbol,
    parse_number,
)
from tickforge.sources import schemas

KLINE_COLUMNS = ["page_id", "position", "symbol", "fetched_at", "open_time", "open", "high",
                 "low", "close", "volume", "close_time"]
FX_RATE_COLUMNS = ["response_id", "date", "base_currency", "target_currency", "rate"]


def _json_object_text(body: Column) -> Column:
    return F.ltrim(body).startswith("{")


def _json_array_text(body: Column) -> Column:
    return F.ltrim(body).startswith("[")


# --- exchange info -----------------------------------------------------------------------------

def decode_exchange_info(responses: DataFrame) -> DataFrame:
    """One row per element of ``symbols`` of every status-200 exchange-info response.

    ``position`` is the 0-based index in the array; symbol, status and quote
    asset are kept as given (case included), a missing field is NULL.
    """
    ok = responses.where((F.col("kind") == "exchange_info") & (F.col("http_status") == 200)
                         & _json_object_text(F.col("body")))
    parsed = ok.select("response_id", "fetched_at",
                       F.from_json("body", schemas.EXCHANGE_INFO_BODY).alias("_p"))
    return (parsed.select("response_id", "fetched_at",
                          F.posexplode("_p.symbols").alias("position", "_s"))
            .select("response_id", "fetched_at", F.col("position").cast("int"),
                    F.col("_s.symbol").alias("symbol"), F.col("_s.status").alias("status"),
                    F.col("_s.quoteAsset").alias("quote_asset")))


def latest_response(responses: DataFrame, kind: str) -> DataFrame:
    """The status-200 response of ``kind`` with the greatest fetched_at, then response_id."""
    ok = responses.where((F.col("kind") == kind) & (F.col("http_status") == 200))
    latest = ok.agg(F.max_by(F.struct(*responses.columns),
                             F.struct("fetched_at", "response_id")).alias("_r"))
    return latest.where(F.col("_r").isNotNull()).select("_r.*")


def tradable_pairs(responses: DataFrame, quote: str = settings.QUOTE_ASSET) -> DataFrame:
    """Distinct pairs trading against ``quote`` in the latest exchange-info payload."""
    entries = decode_exchange_info(latest_response(responses, "exchange_info"))
    return (entries.where((F.col("status") == "TRADING") & (F.col("quote_asset") == quote)
                          & F.col("symbol").isNotNull())
            .select("symbol").distinct())


# --- market listing ----------------------------------------------------------------------------

def decode_market_listing(responses: DataFrame, quote: str = settings.QUOTE_ASSET) -> DataFrame:
    """One row per coin of every status-200 market-listing array, in response order.

    The ticker is upper-cased and the pair derived from it; coins sharing a
    ticker are all kept. ``updated_at`` is the response's fetch time.
    """
    ok = responses.where((F.col("kind") == "market_listing") & (F.col("http_status") == 200)
                         & _json_array_text(F.col("body")))
    parsed = ok.select("response_id", "fetched_at",
                       F.from_json("body", schemas.MARKET_LISTING_BODY).alias("_p"))
    coins = parsed.select("response_id", "fetched_at",
                          F.posexplode("_p").alias("position", "_c"))
    ticker = F.upper(F.col("_c.symbol"))
    return coins.select(
        "response_id", F.col("position").cast("int"),
        F.col("_c.id").alias("coin_id"),
        F.col("_c.name").alias("name"),
        ticker.alias("symbol"),
        pair_symbol(F.col("_c.symbol"), quote).alias("binance_symbol"),
        F.col("_c.market_cap_rank").try_cast("int").alias("rank"),
        F.col("_c.image").alias("image_url"),
        F.col("fetched_at").alias("updated_at"))


# --- FX spot and archive -----------------------------------------------------------------------

def _spot_fields(responses: DataFrame) -> DataFrame:
    obj = F.from_json(F.col("body"), "map<string,string>")
    rate_obj = F.from_json(F.get_json_object(F.col("body"), "$['" + schemas.FX_SPOT_RATE_OBJECT + "']"),
                           schemas.FX_SPOT_BODY)
    return responses.select("*", obj.alias("_top"), rate_obj.alias("_rate_obj"))


def _spot_rate(df: DataFrame) -> Column:
    text = F.trim(F.col("_rate_obj")[schemas.FX_SPOT_RATE_FIELD])
    return parse_number(text)


def decode_fx_spot(responses: DataFrame) -> DataFrame:
    """USD to NGN rows from status-200 spot payloads whose rate text is a number.

    The day is the request day; a zero rate is kept. Rate-limit and error
    bodies give no row; repeated responses each give a row.
    """
    spot = _spot_fields(responses.where((F.col("kind") == "spot") & (F.col("http_status") == 200)))
    rows = spot.select("response_id", F.col("request_date").alias("date"),
                       F.lit(settings.BASE_CURRENCY).alias("base_currency"),
                       F.lit(settings.TARGET_CURRENCY).alias("target_currency"),
                       _spot_rate(spot).alias("rate"))
    return rows.where(F.col("rate").isNotNull()).select(*FX_RATE_COLUMNS)


def _archive_rate_text(responses: DataFrame) -> Column:
    parsed = F.from_json(F.col("body"), schemas.FX_ARCHIVE_BODY)
    return parsed["usd"]["ngn"]


def decode_fx_archive(responses: DataFrame) -> DataFrame:
    """USD to NGN rows from status-200 archive payloads with a non-zero ``usd.ngn``.

    The day comes from the request, not the body; other currencies are ignored.
    """
    arc = responses.where((F.col("kind") == "archive") & (F.col("http_status") == 200))
    rate = parse_number(F.trim(_archive_rate_text(arc)))
    rows = arc.select("response_id", F.col("request_date").alias("date"),
                      F.lit(settings.BASE_CURRENCY).alias("base_currency"),
                      F.lit(settings.TARGET_CURRENCY).alias("target_currency"),
                      rate.alias("rate"))
    return rows.where(F.col("rate").isNotNull() & (F.col("rate") != 0)).select(*FX_RATE_COLUMNS)


def rejected_fx_responses(responses: DataFrame) -> DataFrame:
    """Spot and archive responses that yield no usable rate, with the reason.

    ``http_error`` for a non-200 status; for spot ``rate_limited`` when the
    body has a top-level Note or Information key, else ``no_rate``; for archive
    ``zero_rate`` when usd.ngn is 0, else ``no_rate``.
    """
    fx = responses.where(F.col("kind").isin("spot", "archive"))
    fx = _spot_fields(fx)
    spot_rate = _spot_rate(fx)
    arc_rate = parse_number(F.trim(_archive_rate_text(fx)))
    is_spot = F.col("kind") == "spot"
    ok = F.col("http_status") == 200
    rate_limited = (F.coalesce(F.map_contains_key(F.col("_top"), "Note"), F.lit(False))
                    | F.coalesce(F.map_contains_key(F.col("_top"), "Information"), F.lit(False)))
    reason = (F.when(~ok, F.lit("http_error"))
              .when(is_spot & spot_rate.isNotNull(), F.lit(None))
              .when(is_spot & rate_limited, F.lit("rate_limited"))
              .when(is_spot, F.lit("no_rate"))
              .when(arc_rate.isNotNull() & (arc_rate != 0), F.lit(None))
              .when(arc_rate == 0, F.lit("zero_rate"))
              .otherwise(F.lit("no_rate")))
    return (fx.select("response_id", "kind", "request_date", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


# --- candle pages ------------------------------------------------------------------------------

def _is_epoch_ms(text: Column) -> Column:
    """An integer of at most 15 digits, which any timestamp can hold."""
    return is_integer_text(text) & (F.length(F.regexp_replace(text, "^-?0*", "")) <= 15)


def _one_json_array(body: Column) -> Column:
    """The text is one array of arrays: nothing follows the bracket that closes it.

    The JSON parser itself ignores text after the first value.
    """
    return _json_array_text(body) & ~body.rlike(r"^\s*\[\s*\]\s*\S|\]\s*\]\s*\S")


def _candle_is_valid(c: Column) -> Column:
    checks = [F.size(c) >= 7, _is_epoch_ms(F.get(c, 0)), _is_epoch_ms(F.get(c, 6))]
    checks += [is_plain_decimal(F.trim(F.get(c, i))) for i in range(1, 6)]
    ok = checks[0]
    for check in checks[1:]:
        ok = ok & check
    return ok


def classify_kline_pages(pages: DataFrame) -> DataFrame:
    """Pages with their parsed candles and a load verdict.

    ``reason`` is NULL for a loadable page, ``http_error`` for a non-200
    status, and ``unparseable`` when the body is not an array of arrays or any
    candle has fewer than 7 values, a non-integer time or a bad number. One
    bad value rejects the whole page, so a cursor can never skip past it.
    """
    body = F.when(_one_json_array(F.col("body")), F.from_json("body", schemas.KLINE_PAGE_BODY))
    parsed = pages.withColumn("_candles", body)
    valid = F.coalesce(F.forall("_candles", _candle_is_valid), F.lit(False))
    reason = (F.when(F.col("http_status") != 200, F.lit("http_error"))
              .when(~valid, F.lit("unparseable")))
    return parsed.withColumn("reason", reason)


def explode_candles(classified: DataFrame) -> DataFrame:
    """One typed row per candle of the loadable pages (positions 7-11 dropped)."""
    good = classified.where(F.col("reason").isNull())
    rows = good.select("page_id", "symbol", "fetched_at",
                       F.posexplode("_candles").alias("position", "_c"))
    return rows.select(
        "page_id", F.col("position").cast("int"), "symbol", "fetched_at",
        epoch_ms_to_timestamp(F.get("_c", 0).cast("bigint")).alias("open_time"),
        parse_number(F.trim(F.get("_c", 1))).alias("open"),
        parse_number(F.trim(F.get("_c", 2))).alias("high"),
        parse_number(F.trim(F.get("_c", 3))).alias("low"),
        parse_number(F.trim(F.get("_c", 4))).alias("close"),
        parse_number(F.trim(F.get("_c", 5))).alias("volume"),
        epoch_ms_to_timestamp(F.get("_c", 6).cast("bigint")).alias("close_time"))


def decode_kline_pages(pages: DataFrame) -> DataFrame:
    """Every candle of every loadable page, with its page and 0-based position.

    Repeated pages give repeated candles under their own page_id; nothing is
    deduplicated here. Empty pages give no rows.
    """
    return explode_candles(classify_kline_pages(pages)).select(*KLINE_COLUMNS)


def rejected_kline_pages(pages: DataFrame) -> DataFrame:
    """Pages that cannot be loaded, with the reason (see ``classify_kline_pages``)."""
    return (classify_kline_pages(pages).where(F.col("reason").isNotNull())
            .select("page_id", "symbol", "fetched_at", "http_status", "reason"))
