"""Build runs: rebuild the marts, export snapshots and run the declared checks."""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge import settings
from tickforge.operators.changes import table_changes
from tickforge.operators.indicators import add_signals
from tickforge.operators.quality import Check, run_checks, run_keyed_checks
from tickforge.plans import models as M
from tickforge.plans.loader import parse_pages, run_once
from tickforge.plans.stored_tables import LOADED, MARTS
from tickforge.sources.table_store import TableStore
from tickforge.sources.tables import publish_view, read_csv_snapshot, write_csv_snapshot

DIM_COINS_SCHEMA = MARTS["dim_coins"].schema
FCT_FX_RATES_SCHEMA = MARTS["fct_fx_rates"].schema
log = logging.getLogger(__name__)


def staged_models(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The staged and intermediate models over one read of the stored tables."""
    prices = M.stg_crypto_prices(tables["raw_klines"])
    fx = M.stg_fx_rates(tables["raw_fx_rates"])
    coins = M.stg_coins(tables["target_coins"])
    hourly = M.int_hourly_prices_converted(prices, fx, coins)
    return {"stg_crypto_prices": prices, "stg_fx_rates": fx, "stg_coins": coins,
            "int_hourly_prices_converted": hourly}


def marts(models: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The four marts from the staged models."""
    hourly = models["int_hourly_prices_converted"]
    return {"dim_coins": M.dim_coins(models["stg_coins"]),
            "fct_fx_rates": M.fct_fx_rates(models["stg_fx_rates"]),
            "fct_price_history": M.fct_price_history(hourly),
            "fct_crypto_signals": M.fct_crypto_signals(hourly)}


def publish_marts(store: TableStore, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Rebuild the four marts in full, each in place of the stored one, and return them as written.

    The staged and intermediate models are exposed as temporary views by name.
    The two hourly marts come from one pass over the candles: the joined model
    with its signal columns is computed once, kept (memory, then disk; lost
    blocks are recomputed from lineage) and written as both marts. Readers see
    the old marts until the store is committed, then all four new ones.
    """
    models = staged_models(tables)
    for name, df in models.items():
        publish_view(df, name)
    hourly = add_signals(models["int_hourly_prices_converted"]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return {"dim_coins": store.replace("dim_coins", M.dim_coins(models["stg_coins"])),
                "fct_fx_rates": store.replace("fct_fx_rates", M.fct_fx_rates(models["stg_fx_rates"])),
                "fct_price_history": store.replace("fct_price_history", M.fct_price_history(hourly)),
                "fct_crypto_signals": store.replace("fct_crypto_signals", hourly)}
    finally:
        hourly.unpersist()


def run_marts(store: TableStore, tables: dict[str, DataFrame]) -> DataFrame:
    """Publish the four marts and report their sizes, counted in the written files."""
    built = publish_marts(store, tables)
    store.commit()
    return store.spark.createDataFrame([(name, df.count()) for name, df in built.items()], "mart string, n_rows bigint")


def daily_run(store: TableStore, landed: dict[str, DataFrame], now: dt.datetime = settings.REFRESH_NOW,
              today: dt.date = settings.TODAY) -> DataFrame:
    """The daily cycle: load what has landed, rebuild the marts, check them, and report what changed in each.

    Marts that were never published are first built from the stored tables, so
    that there is something to compare with. The loaded tables, the marts and
    the check report are committed together: a cycle that stops half-way changes nothing
    and can be run again. Failed checks are logged and kept in ``quality_report``.
    """
    store.ensure(*LOADED)
    if not all(map(store.exists, MARTS)):
        publish_marts(store, {name: store.read(name) for name in LOADED})
        store.commit()
    before = {name: store.read(name) for name in MARTS}
    run_once(store, landed, parse_pages(store, landed["kline_pages"]), now, today)
    loaded = {name: store.read(name) for name in LOADED}
    after = publish_marts(store, loaded)
    report = store.replace("quality_report", quality_report(loaded))
    store.commit()
    for failed in report.where("NOT passed").collect():
        log.warning("%s %s on %s: %d failures", failed.model, failed.check_name, failed.column_name, failed.n_failures)
    changes = [table_changes(before[name], after[name], MARTS[name].keys).select(F.lit(name).alias("mart"), "*") for name in MARTS]
    return reduce(DataFrame.unionByName, changes)


def export_snapshots(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write dim_coins and fct_fx_rates as CSV and check they read back equal.

    ``n_rows`` counts the data rows read back; ``matches`` is true when the
    file, read with the mart's schema, equals the mart as a multiset of rows.
    """
    models = staged_models(tables)
    built = {"dim_coins": (M.dim_coins(models["stg_coins"]), DIM_COINS_SCHEMA),
             "fct_fx_rates": (M.fct_fx_rates(models["stg_fx_rates"]), FCT_FX_RATES_SCHEMA)}
    rows = []
    for name, (df, schema) in built.items():
        path = f"{out_dir}/{name}.csv"
        write_csv_snapshot(df, path)
        back = read_csv_snapshot(spark, path, schema)
        same = back.exceptAll(df).isEmpty() and df.exceptAll(back).isEmpty()
        rows.append((name, back.count(), same))
    return spark.createDataFrame(rows, "mart string, n_rows bigint, matches boolean")


DECLARED_CHECKS = {
    "stg_crypto_prices": [Check("stg_crypto_prices", "not_null", ("symbol",)),
                          Check("stg_crypto_prices", "not_null", ("price_timestamp",)),
                          Check("stg_crypto_prices", "not_null", ("price_usd",))],
    "stg_fx_rates": [Check("stg_fx_rates", "not_null", ("fx_date",)),
                     Check("stg_fx_rates", "unique", ("fx_date",))],
    "stg_coins": [Check("stg_coins", "not_null", ("symbol",)),
                  Check("stg_coins", "unique", ("symbol",))],
    "fct_fx_rates": [Check("fct_fx_rates", "not_null", ("fx_date",)),
                     Check("fct_fx_rates", "unique", ("fx_date",))],
    "dim_coins": [Check("dim_coins", "not_null", ("symbol",)),
                  Check("dim_coins", "unique", ("symbol",))],
    "fct_price_history": [Check("fct_price_history", "not_null", ("price_timestamp",)),
                          Check("fct_price_history", "unique", ("symbol", "price_timestamp"))],
}


def quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """All thirteen declared checks, one report row each, every check always run.

    The staged candles and the price-history mart hold the same rows (the
    mart is the staged candles with two left joins on unique keys), so their
    five checks run in one grouped pass over the joined hourly model; the
    small FX and coin models are checked on their own.
    """
    models = staged_models(tables)
    built = {**models, **marts(models)}
    candle_models = ("stg_crypto_prices", "fct_price_history")
    candle_checks = [c for name in candle_models for c in DECLARED_CHECKS[name]]
    parts = [run_keyed_checks(built["fct_price_history"].withColumn(
        "price_usd", F.col("close_usd")), candle_checks, ["symbol", "price_timestamp"])]
    parts += [run_checks(built[name], checks) for name, checks in DECLARED_CHECKS.items()
              if name not in candle_models]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
