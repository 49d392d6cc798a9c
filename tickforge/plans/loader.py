"""The loader: refresh the coin universe, sync FX rates, sync candles.

Each step reads the stored tables as the step before left them, computes its
batch as one Spark plan and upserts it. A run becomes visible to others, all
tables at once, when its store is committed; the next run goes on from there.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge import settings
from tickforge.functions import date_spine
from tickforge.operators import incremental as inc
from tickforge.operators import universe as uni
from tickforge.operators.candles import CANDLE_COLUMNS
from tickforge.session import new_run_dir
from tickforge.sources import payloads
from tickforge.sources.table_store import TableStore
from tickforge.sources.tables import publish_table


@dataclass
class LandedPages:
    """Candle pages parsed once: the candles of loadable pages, and the pages kept apart with a reason."""

    candles: DataFrame
    rejected: DataFrame


def parse_pages(store: TableStore, pages: DataFrame) -> LandedPages:
    """Parse each page body once: its candles are written for the syncs to come, rejected pages are stored apart."""
    store.ensure("rejected_kline_pages")
    classified = payloads.classify_kline_pages(pages).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rejected = store.upsert("rejected_kline_pages", classified.where(F.col("reason").isNotNull()))
        candles = publish_table(payloads.explode_candles(classified).select(*CANDLE_COLUMNS, "fetched_at", "page_id"),
                                new_run_dir(store.spark, "landed_candles"))
    finally:
        classified.unpersist()
    return LandedPages(candles, rejected)


@dataclass
class CandleSync:
    """What one candle sync loaded, from which cursors, with a summary per tracked pair."""

    loaded: DataFrame
    cursors: DataFrame
    summary: DataFrame


def sync_candles(store: TableStore, landed: LandedPages, start_ms: int = settings.BACKFILL_START_MS,
                 page_limit: int = settings.PAGE_LIMIT) -> CandleSync:
    """Load each tracked pair's next page of candles past its last stored one."""
    store.ensure("target_coins", "raw_klines")
    coins = store.read("target_coins")
    # Replaced versions do not change a pair's last hour, so they need not be sorted out first.
    cursors = publish_table(inc.resume_cursors(coins, store.table("raw_klines").versions(), start_ms),
                            new_run_dir(store.spark, "resume_cursors"))
    loaded = store.upsert("raw_klines", inc.candles_to_load(inc.due_candles(landed.candles, cursors), page_limit))
    return CandleSync(loaded, cursors, inc.load_summary(coins, loaded, landed.rejected))


def fx_batch(spark: SparkSession, raw_fx_rates: DataFrame, fx_responses: DataFrame,
             start: dt.date = settings.BACKFILL_START,
             today: dt.date = settings.TODAY) -> DataFrame:
    """The rows one FX sync fills: today from spot, missing past days from archive.

    Days already stored, even with a 0 rate, are never refetched; days without
    a usable payload stay missing so a later run retries them. Of several
    usable responses for one day the latest fetched wins.
    """
    fetched = fx_responses.select("response_id", "fetched_at")
    spot = payloads.decode_fx_spot(fx_responses).where(F.col("date") == F.lit(today))
    archive = (payloads.decode_fx_archive(fx_responses)
               .join(date_spine(spark, start, today, "date"), "date", "left_semi"))
    stored = raw_fx_rates.select("date").distinct()
    candidates = spot.unionByName(archive).join(fetched, "response_id").join(stored, "date",
                                                                             "left_anti")
    return inc.latest_per_day(candidates).select(*inc.FX_ROW_COLUMNS, "fetched_at")


def sync_fx(store: TableStore, fx_responses: DataFrame, start: dt.date = settings.BACKFILL_START,
            today: dt.date = settings.TODAY) -> DataFrame:
    """Fill missing FX days of the stored rates; returns the filled rows."""
    store.ensure("raw_fx_rates")
    filled = fx_batch(store.spark, store.read("raw_fx_rates"), fx_responses, start, today)
    return store.upsert("raw_fx_rates", filled.withColumnRenamed("fetched_at", "loaded_at"))


def refresh_universe(store: TableStore, responses: DataFrame, now: dt.datetime = settings.REFRESH_NOW) -> DataFrame | None:
    """Store the chosen coins if a refresh is due; returns them, or None if it is not."""
    store.ensure("target_coins")
    if not uni.is_refresh_due(store.read("target_coins"), now):
        return None
    return store.upsert("target_coins", uni.chosen_coins(responses, now))


@dataclass
class Run:
    """What one loader run stored: coins (None: no refresh was due), FX rates and candles."""

    coins: DataFrame | None
    rates: DataFrame
    candles: CandleSync


def run_once(store: TableStore, responses: dict[str, DataFrame], landed: LandedPages,
             now: dt.datetime = settings.REFRESH_NOW, today: dt.date = settings.TODAY,
             page_limit: int = settings.PAGE_LIMIT) -> Run:
    """Refresh the universe, sync FX, then sync candles for every tracked pair, each on what the one before stored."""
    coins = refresh_universe(store, responses["market_responses"], now)
    rates = sync_fx(store, responses["fx_responses"], settings.BACKFILL_START, today)
    return Run(coins, rates, sync_candles(store, landed, page_limit=page_limit))


def run_loader(store: TableStore, responses: dict[str, DataFrame], now: dt.datetime = settings.REFRESH_NOW,
               today: dt.date = settings.TODAY) -> DataFrame:
    """One loader run, committed; per stored table the rows it upserted and the rows held afterwards."""
    run = run_once(store, responses, parse_pages(store, responses["kline_pages"]), now, today)
    store.commit()
    upserted = {"target_coins": run.coins, "raw_fx_rates": run.rates, "raw_klines": run.candles.loaded}
    summary = [(name, 0 if rows is None else rows.count(), store.read(name).count()) for name, rows in upserted.items()]
    return store.spark.createDataFrame(summary, "table string, n_upserted bigint, n_rows bigint")


def catch_up(store: TableStore, responses: dict[str, DataFrame], pages: DataFrame, now: dt.datetime = settings.REFRESH_NOW,
             today: dt.date = settings.TODAY, page_limit: int = settings.PAGE_LIMIT, most_runs: int | None = None) -> DataFrame:
    """Run the loader until it finds no more candles, and return its log: one row per run and pair that loaded any.

    Tables and log are committed together after each run, so a process that
    stops, or does ``most_runs`` at most, can be followed by another that goes on where it was.
    Pages are parsed once for all runs. The universe and the rates are brought up to date
    in the first one; the same responses hold nothing new for the others.
    """
    landed = parse_pages(store, pages)
    refresh_universe(store, responses["market_responses"], now)
    sync_fx(store, responses["fx_responses"], settings.BACKFILL_START, today)
    store.ensure("load_log")
    done = store.read("load_log").agg(F.max("run")).first()[0] or 0
    last = None if most_runs is None else done + most_runs
    while last is None or done < last:
        sync = sync_candles(store, landed, page_limit=page_limit)
        log = (sync.loaded.groupBy("symbol")
               .agg(F.count("*").alias("n_rows"), F.min("open_time").alias("first_open_time"), F.max("open_time").alias("last_open_time"))
               .join(sync.cursors, "symbol").withColumn("run", F.lit(done + 1)))
        logged = store.upsert("load_log", log)
        store.commit()
        if logged.isEmpty():
            break
        done += 1
    return store.read("load_log")
