"""Declared schemas of the stored tables, landed payload tables and payload bodies.

Stored and landed tables are always read with these schemas, never inferred.
Payload bodies are parsed with ``from_json`` and only the fields in use are
declared; numbers inside candle arrays are kept as their JSON text so they can
be validated before they are typed.
"""

from pyspark.sql import types as T

RAW_KLINES = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("open_time", T.TimestampNTZType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("close_time", T.TimestampNTZType()),
])

RAW_FX_RATES = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("base_currency", T.StringType()),
    T.StructField("target_currency", T.StringType()),
    T.StructField("rate", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

TARGET_COINS = T.StructType([
    T.StructField("coin_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("binance_symbol", T.StringType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("image_url", T.StringType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

KLINE_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("start_ms", T.LongType()),
    T.StructField("request_date", T.DateType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

TICKS = T.StructType([
    T.StructField("tick_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("is_buyer_maker", T.BooleanType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

MARKET_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

FX_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("request_date", T.DateType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

TABLES = {
    "raw_klines": RAW_KLINES,
    "raw_fx_rates": RAW_FX_RATES,
    "target_coins": TARGET_COINS,
    "kline_pages": KLINE_PAGES,
    "backfill_pages": KLINE_PAGES,
    "ticks": TICKS,
    "market_responses": MARKET_RESPONSES,
    "fx_responses": FX_RESPONSES,
}

# Payload body schemas (fields in use only).
EXCHANGE_INFO_BODY = "struct<symbols:array<struct<symbol:string,status:string,quoteAsset:string>>>"
MARKET_LISTING_BODY = ("array<struct<id:string,symbol:string,name:string,"
                       "market_cap_rank:string,image:string>>")
FX_SPOT_BODY = "map<string,string>"
FX_SPOT_RATE_OBJECT = "Realtime Currency Exchange Rate"
FX_SPOT_RATE_FIELD = "5. Exchange Rate"
FX_ARCHIVE_BODY = "struct<usd:map<string,string>>"
KLINE_PAGE_BODY = "array<array<string>>"
