"""The tables that the loader and the build runs keep: their columns, keys and partitions."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickforge.session import new_run_dir
from tickforge.sources import schemas
from tickforge.sources.table_store import Definition, TableStore


def opening_month() -> Column:
    """The first day of the month a candle opens in: the candle table's partition."""
    return F.trunc(F.to_date(F.col("open_time")), "month")


def _columns(**types: str) -> StructType:
    columns = StructType()
    for name, kind in types.items():
        columns.add(name, kind)
    return columns


LOADED = {
    "target_coins": Definition(schemas.TARGET_COINS, ["binance_symbol"]),
    "raw_fx_rates": Definition(schemas.RAW_FX_RATES, ["date"]),
    "raw_klines": Definition(schemas.RAW_KLINES, ["symbol", "open_time"], ("open_month", opening_month)),
}
MARTS = {
    "dim_coins": Definition(_columns(
        symbol="string", coin_name="string", market_cap_rank="integer", image_url="string",
        is_top_5="boolean"), ["symbol"]),
    "fct_fx_rates": Definition(_columns(
        fx_date="date", usd_ngn_rate="double", rate_change="double"), ["fx_date"]),
    "fct_price_history": Definition(_columns(
        symbol="string", coin_name="string", price_timestamp="timestamp_ntz", open_usd="double",
        high_usd="double", low_usd="double", close_usd="double", open_ngn="double", high_ngn="double",
        low_ngn="double", close_ngn="double", volume_crypto="double", usd_ngn_rate="double"), ["symbol", "price_timestamp"]),
    "fct_crypto_signals": Definition(_columns(
        symbol="string", coin_name="string", price_timestamp="timestamp_ntz", price_usd="double",
        price_ngn="double", usd_ngn_rate="double", volume_crypto="double", moving_avg_7d_usd="double",
        hourly_volatility_pct="double", rsi_14h="double", trend_signal="string"), ["symbol", "price_timestamp"]),
}
RECORDS = {
    "rejected_kline_pages": Definition(_columns(
        page_id="long", symbol="string", fetched_at="timestamp_ntz", http_status="integer", reason="string"), ["page_id"]),
    "load_log": Definition(_columns(
        run="integer", symbol="string", start_ms="long", n_rows="long", first_open_time="timestamp_ntz",
        last_open_time="timestamp_ntz"),
        ["run", "symbol"]),
    "quality_report": Definition(_columns(
        model="string", column_name="string", check_name="string", n_failures="long", passed="boolean"),
        ["model", "column_name", "check_name"]),
}


def open_store(spark: SparkSession, root: str) -> TableStore:
    """The stored tables below ``root``; those that do not exist yet are made when a run first needs them."""
    return TableStore(spark, root, LOADED | MARTS | RECORDS)


def store_over(spark: SparkSession, tables_dir: str, name: str) -> TableStore:
    """A new store in shared storage that goes on from the loaded tables in ``tables_dir``, which stay as they are."""
    store = open_store(spark, new_run_dir(spark, name))
    for table in LOADED:
        store.adopt(table, f"{tables_dir}/{table}.parquet")
    return store
