"""Published queries: one function per query, each taking ``(spark, tables_dir)``.

``tables_dir`` holds the stored and landed tables as ``<name>.parquet``. Jobs
that persist tables, snapshots or checkpoints write below a fresh run folder
inside the cluster's shared folder (``spark.checkpoint.dir``); they never
modify the input tables.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from tickforge import settings
from tickforge.operators import audits, incremental, requests, universe
from tickforge.operators.candles import hourly_candles_from_ticks as build_candles
from tickforge.plans import forecast, loader, marts, models, repair, signals, trades
from tickforge.plans.stored_tables import open_store, store_over
from tickforge.session import new_run_dir, shared_dir
from tickforge.sources import payloads
from tickforge.sources.table_store import TableStore
from tickforge.sources.tables import publish_table, scan_source
from tickforge.streaming import candle_ingest
from tickforge.streaming import hourly_candles as trade_stream


class _Tables(dict):
    """Tables by name, each opened when first asked for, so a job needs only those it reads."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        super().__init__()
        self.source = spark, tables_dir

    def __missing__(self, name: str) -> DataFrame:
        table = self[name] = scan_source(*self.source, name)
        return table


def read_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The stored and landed tables with their declared schemas."""
    return _Tables(spark, tables_dir)


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return scan_source(spark, tables_dir, name)


def _stg(spark, tables_dir):
    t = read_tables(spark, tables_dir)
    return marts.staged_models(t)


# --- payload decoders -----------------------------------------------------------------------

def decode_kline_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every candle of every loadable landed page, one row per candle."""
    return payloads.decode_kline_pages(_t(spark, tables_dir, "kline_pages"))


def rejected_kline_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed candle pages that cannot be loaded, with the reason."""
    return payloads.rejected_kline_pages(_t(spark, tables_dir, "kline_pages"))


def decode_exchange_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per listed pair of every exchange-info payload."""
    return payloads.decode_exchange_info(_t(spark, tables_dir, "market_responses"))


def decode_market_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per listed coin of every market-listing payload."""
    return payloads.decode_market_listing(_t(spark, tables_dir, "market_responses"))


def decode_fx_spot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """USD to NGN rows from spot FX payloads."""
    return payloads.decode_fx_spot(_t(spark, tables_dir, "fx_responses"))


def decode_fx_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid USD to NGN rows from archive FX payloads."""
    return payloads.decode_fx_archive(_t(spark, tables_dir, "fx_responses"))


def rejected_fx_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """FX payloads that yield no usable rate, with the reason."""
    return payloads.rejected_fx_responses(_t(spark, tables_dir, "fx_responses"))


# --- universe -------------------------------------------------------------------------------

def tradable_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs trading against USDT in the latest exchange-info payload."""
    return payloads.tradable_pairs(_t(spark, tables_dir, "market_responses"))


def select_top_coins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to ten tradable coins of the latest listing, in listing order."""
    return universe.select_top_coins(_t(spark, tables_dir, "market_responses"))


def refresh_due(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the coin universe is due for a refresh at the stored clock."""
    return universe.refresh_due(_t(spark, tables_dir, "target_coins"), settings.NOW)


def refresh_universe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The coin table after a refresh run a day after the stored clock, as stored."""
    store = store_over(spark, tables_dir, "refresh_universe")
    loader.refresh_universe(store, _t(spark, tables_dir, "market_responses"))
    store.commit()
    return store.read("target_coins")


def universe_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which stored pairs a refresh keeps, replaces or adds."""
    return universe.universe_changes(_t(spark, tables_dir, "target_coins"),
                                     _t(spark, tables_dir, "market_responses"),
                                     settings.REFRESH_NOW)


def coin_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listed coin's name, pair and rank with the time span in which they held."""
    return universe.coin_history(_t(spark, tables_dir, "market_responses"))


# --- FX sync --------------------------------------------------------------------------------

def rate_present(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether today's FX rate is stored."""
    return incremental.rate_present(_t(spark, tables_dir, "raw_fx_rates"), settings.TODAY)


def missing_fx_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill days without a stored FX rate."""
    return incremental.missing_fx_dates(spark, _t(spark, tables_dir, "raw_fx_rates"),
                                        settings.BACKFILL_START, settings.TODAY)


def sync_fx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The FX rows one sync fills and upserts."""
    store = store_over(spark, tables_dir, "sync_fx")
    filled = loader.sync_fx(store, _t(spark, tables_dir, "fx_responses"))
    store.commit()
    return filled.select(*incremental.FX_ROW_COLUMNS)


# --- candle sync ----------------------------------------------------------------------------

def plan_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fewest requests that complete the tracked pairs' candles, and the FX days still missing."""
    return requests.plan_requests(*[_t(spark, tables_dir, name) for name in ("raw_klines", "target_coins", "raw_fx_rates")])


def high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest stored candle opening time per pair."""
    return incremental.high_water_mark(_t(spark, tables_dir, "raw_klines"))


def resume_cursors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tracked pair, the start of its next candle request."""
    return incremental.resume_cursors(_t(spark, tables_dir, "target_coins"),
                                      _t(spark, tables_dir, "raw_klines"))


def _candidates(spark, tables_dir):
    return incremental.candidate_candles(_t(spark, tables_dir, "target_coins"),
                                         _t(spark, tables_dir, "raw_klines"),
                                         _t(spark, tables_dir, "kline_pages"))


def candle_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candles one sync leaves for later runs because of the page limit."""
    candidates = publish_table(_candidates(spark, tables_dir), new_run_dir(spark, "candidate_candles"))
    return incremental.candle_backlog(candidates)


def _sync(spark: SparkSession, tables_dir: str, name: str) -> tuple[loader.CandleSync, TableStore]:
    store = store_over(spark, tables_dir, name)
    tracked = incremental.tracked_pairs(_t(spark, tables_dir, "target_coins"))
    pages = _t(spark, tables_dir, "kline_pages").join(tracked, "symbol", "left_semi")
    result = loader.sync_candles(store, loader.parse_pages(store, pages))
    store.commit()
    return result, store


def sync_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The candles one sync loads and upserts."""
    return _sync(spark, tables_dir, "sync_candles")[0].loaded


def load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows loaded and pages rejected per tracked pair by one sync."""
    return _sync(spark, tables_dir, "load_summary")[0].summary


def upsert_klines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored candle table after upserting one sync's batch, as the next run will find it."""
    return _sync(spark, tables_dir, "upsert_klines")[1].read("raw_klines")


def run_loader(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One loader run over the three stored tables; rows upserted and held per table."""
    return loader.run_loader(store_over(spark, tables_dir, "run_loader"), read_tables(spark, tables_dir))


def catch_up_loader(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the loader over all landed and backfill pages until nothing is left; what each run loaded per pair."""
    tables = read_tables(spark, tables_dir)
    pages = tables["kline_pages"].unionByName(tables["backfill_pages"])
    return loader.catch_up(store_over(spark, tables_dir, "catch_up_loader"), tables, pages)


# --- staged models and marts ----------------------------------------------------------------

def stg_crypto_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged hourly prices, one row per pair and hour."""
    return models.stg_crypto_prices(_t(spark, tables_dir, "raw_klines"))


def stg_fx_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged daily FX rates, one per day."""
    return models.stg_fx_rates(_t(spark, tables_dir, "raw_fx_rates"))


def stg_coins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged coins keyed by pair."""
    return models.stg_coins(_t(spark, tables_dir, "target_coins"))


def int_hourly_prices_converted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly prices with the same day's FX rate and coin metadata."""
    return _stg(spark, tables_dir)["int_hourly_prices_converted"]


def _published(spark: SparkSession, tables_dir: str) -> TableStore:
    """The marts published from one folder of tables, always in the same place."""
    return open_store(spark, f"{shared_dir(spark)}/tickforge/published/{hashlib.sha256(tables_dir.encode()).hexdigest()[:16]}")


def _publish(spark: SparkSession, tables_dir: str, name: str, built: DataFrame) -> DataFrame:
    store = _published(spark, tables_dir)
    mart = store.replace(name, built)
    store.commit()
    return mart


def _hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stg(spark, tables_dir)["int_hourly_prices_converted"]


def dim_coins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The coin dimension mart, rebuilt in full."""
    return _publish(spark, tables_dir, "dim_coins", models.dim_coins(stg_coins(spark, tables_dir)))


def fct_fx_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily FX mart, rebuilt in full."""
    return _publish(spark, tables_dir, "fct_fx_rates", models.fct_fx_rates(stg_fx_rates(spark, tables_dir)))


def fct_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly price-history mart, rebuilt in full."""
    return _publish(spark, tables_dir, "fct_price_history", models.fct_price_history(_hourly(spark, tables_dir)))


def fct_crypto_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly signal mart, rebuilt in full."""
    return _publish(spark, tables_dir, "fct_crypto_signals", models.fct_crypto_signals(_hourly(spark, tables_dir)))


def daily_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily OHLCV per pair with the day's NGN close, rebuilt in full."""
    built = models.daily_candles(_stg(spark, tables_dir)["int_hourly_prices_converted"])
    return publish_table(built, f"{new_run_dir(spark, 'daily_candles')}/daily_candles")


def pair_summary_24h(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair: latest price in USD and NGN and its 24-hour change, range and volume."""
    return models.pair_summary_24h(_stg(spark, tables_dir)["int_hourly_prices_converted"])


def pair_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair and day: daily return and realised volatility from hourly closes."""
    return models.pair_returns(_stg(spark, tables_dir)["stg_crypto_prices"])


def market_beta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly each pair moves with the whole market, from hourly returns."""
    return models.market_beta(_stg(spark, tables_dir)["stg_crypto_prices"])


def ngn_return_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's gain in NGN per pair, split into the coin's price and the exchange rate."""
    return models.ngn_return_sources(_hourly(spark, tables_dir))


def run_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the four marts in one go, in place of those published before, and report their sizes."""
    return marts.run_marts(_published(spark, tables_dir), read_tables(spark, tables_dir))


def daily_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load what has landed, rebuild and check the marts, and report per mart what changed."""
    return marts.daily_run(store_over(spark, tables_dir, "daily_run"), read_tables(spark, tables_dir))


def export_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV snapshots of the coin and FX marts, checked by reading them back."""
    return marts.export_snapshots(spark, read_tables(spark, tables_dir),
                                  new_run_dir(spark, "export_snapshots"))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The thirteen declared checks over the staged models and marts."""
    return marts.quality_report(read_tables(spark, tables_dir))


# --- audits ---------------------------------------------------------------------------------

def null_price_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged candles with a NULL USD close."""
    return audits.null_price_candles(models.stg_crypto_prices(_t(spark, tables_dir, "raw_klines")))


def duplicate_candle_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored candle keys held by more than one row."""
    return audits.duplicate_candle_keys(_t(spark, tables_dir, "raw_klines"))


def fx_duplicate_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored FX days held by more than one row."""
    return audits.fx_duplicate_dates(_t(spark, tables_dir, "raw_fx_rates"))


def candles_without_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days whose candles get no NGN price."""
    return audits.candles_without_rate(_stg(spark, tables_dir)["int_hourly_prices_converted"])


def candles_without_coin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs with candles but no coin metadata."""
    return audits.candles_without_coin(models.stg_crypto_prices(_t(spark, tables_dir, "raw_klines")),
                                       models.stg_coins(_t(spark, tables_dir, "target_coins")))


def hourly_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing hours inside each pair's stored history."""
    return audits.hourly_gaps(_t(spark, tables_dir, "raw_klines"))


def repair_candle_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill missing hours and replace damaged candles from landed pages or trades; each with its source."""
    pages = _t(spark, tables_dir, "kline_pages").unionByName(_t(spark, tables_dir, "backfill_pages"))
    return repair.repair_candle_history(store_over(spark, tables_dir, "repair_candle_history"), pages, _t(spark, tables_dir, "ticks"))


# --- trades and signals ---------------------------------------------------------------------

def hourly_candles_from_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly OHLCV candles from the raw trade feed."""
    return build_candles(_t(spark, tables_dir, "ticks"))


def signals_from_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The signal mart over candles built from trades."""
    return signals.signals_from_ticks(_t(spark, tables_dir, "ticks"),
                                      _t(spark, tables_dir, "raw_fx_rates"),
                                      _t(spark, tables_dir, "target_coins"))


def trades_with_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trade with its value in NGN and the signals known when it was made."""
    signals_known = models.fct_crypto_signals(_hourly(spark, tables_dir))
    return trades.trades_with_signals(_t(spark, tables_dir, "ticks"), signals_known, stg_fx_rates(spark, tables_dir))


def latest_signal_per_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recent signal row per pair."""
    hourly = _stg(spark, tables_dir)["int_hourly_prices_converted"]
    return signals.latest_signal_per_pair(models.fct_crypto_signals(hourly))


def backtest_trend_signal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What holding each coin only while Bullish would have returned, against holding it throughout."""
    return signals.backtest_trend_signal(models.fct_crypto_signals(_hourly(spark, tables_dir)))


def forecast_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pair's volatility forecast for the coming hour, and the forecasts of the held-out hours.

    The fitted ``model`` and its ``held_out_error`` are kept in the run's folder.
    """
    run = new_run_dir(spark, "forecast_volatility")
    features = publish_table(forecast.volatility_features(models.fct_crypto_signals(_hourly(spark, tables_dir))), f"{run}/features")
    forecasts = forecast.forecast_volatility(features, forecast.fit_volatility(features, f"{run}/model"))
    publish_table(forecast.held_out_error(features, forecasts), f"{run}/held_out_error")
    return forecasts


def signals_since(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signal rows from the refresh start on, with frames reaching into earlier history."""
    return signals.signals_since(_t(spark, tables_dir, "raw_klines"),
                                 _t(spark, tables_dir, "raw_fx_rates"),
                                 _t(spark, tables_dir, "target_coins"))


# --- streaming ------------------------------------------------------------------------------

def _stream_path(tables_dir: str, name: str) -> str:
    """A table as a file stream, be it one file or a folder of them: streams take a pattern for both."""
    return f"{tables_dir}/{name}.parque[t]"


def stream_candle_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed candle pages into a keyed candle table and read it back."""
    run = new_run_dir(spark, "stream_candle_ingest")
    candle_ingest.ingest_pages(spark, _stream_path(tables_dir, "kline_pages"), f"{run}/store", f"{run}/checkpoint")
    return candle_ingest.stored_candles(spark, f"{run}/store")


def stream_hourly_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the trade feed into hourly candles and read the keyed table back."""
    run = new_run_dir(spark, "stream_hourly_candles")
    trade_stream.stream_hourly_candles(spark, _stream_path(tables_dir, "ticks"), f"{run}/store", f"{run}/checkpoint")
    return trade_stream.stored_candles(spark, f"{run}/store")
