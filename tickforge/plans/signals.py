"""Signals from trades, the latest signal per pair, and an incremental signal refresh."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickforge import settings
from tickforge.functions import timestamp_literal
from tickforge.operators.candles import hourly_candles_from_ticks
from tickforge.plans import models as M


def signals_from_ticks(ticks: DataFrame, raw_fx_rates: DataFrame, target_coins: DataFrame) -> DataFrame:
    """The signal mart over candles built from trades instead of stored candles.

    Built candles hold each key once, so they skip the version dedup; the
    signal windows shuffle them once by pair.
    """
    candles = M.rename_prices(hourly_candles_from_ticks(ticks))
    hourly = M.int_hourly_prices_converted(candles, M.stg_fx_rates(raw_fx_rates),
                                           M.stg_coins(target_coins))
    return M.fct_crypto_signals(hourly)


def latest_signal_per_pair(signals: DataFrame) -> DataFrame:
    """Per pair, the signal row with the greatest hour, values as computed over full history.
    """
    latest = signals.groupBy("symbol").agg(
        F.max_by(F.struct(*signals.columns), F.col("price_timestamp")).alias("_r"))
    return latest.select("_r.*").select(*M.FCT_CRYPTO_SIGNALS)


def signals_since(raw_klines: DataFrame, raw_fx_rates: DataFrame, target_coins: DataFrame,
                  since: dt.datetime = settings.SIGNALS_SINCE,
                  ma_rows: int = settings.MOVING_AVERAGE_ROWS,
                  rsi_rows: int = settings.RSI_ROWS) -> DataFrame:
    """Signal rows from ``since`` on, equal to the full mart's rows for those hours.

    Frames count rows, so the first rows in range need up to ``ma_rows - 1``
    earlier rows (and ``rsi_rows`` for the RSI changes). Most pairs have them
    within twice as many hours, a filter that reaches the parquet scan. For
    pairs with gaps there, the newest earlier rows are taken from the rest of
    the table by a ranked limit, which Spark applies in each task before the
    shuffle. The number of passes does not depend on the data.
    """
    need = max(ma_rows - 1, rsi_rows)
    start = timestamp_literal(since)
    lookback = timestamp_literal(since - dt.timedelta(hours=2 * need))
    recent = M.stg_crypto_prices(raw_klines.where(F.col("open_time") >= lookback))
    short = (recent.groupBy("symbol")
             .agg(F.count_if(F.col("price_timestamp") < start).alias("before"),
                  F.max("price_timestamp").alias("last"))
             .where((F.col("before") < need) & (F.col("last") >= start)).select("symbol"))
    earlier = M.stg_crypto_prices(raw_klines.where(F.col("open_time") < lookback).join(short, "symbol", "left_semi"))
    newest = Window.partitionBy("symbol").orderBy(F.col("price_timestamp").desc())
    earlier = earlier.withColumn("_rank", F.row_number().over(newest)).where(F.col("_rank") <= need).drop("_rank")
    hourly = M.int_hourly_prices_converted(recent.unionByName(earlier), M.stg_fx_rates(raw_fx_rates),
                                           M.stg_coins(target_coins))
    return M.fct_crypto_signals(hourly).where(F.col("price_timestamp") >= start)


def backtest_trend_signal(signals: DataFrame) -> DataFrame:
    """Per pair, what holding the coin only after a Bullish hour would have returned, against holding it throughout.

    A step leads from one row with a price above 0 to the next and is held if
    the first is Bullish, so no label acts on its own hour's price. Growth is
    summed as logarithms, which a running sum and a running maximum turn into
    the deepest fall from a peak in one pass by pair.
    """
    by_time = Window.partitionBy("symbol").orderBy("price_timestamp")
    so_far = by_time.rowsBetween(Window.unboundedPreceding, 0)
    price = F.col("price_usd")
    steps = (signals.where(price > 0).select("symbol", "price_timestamp", price, "trend_signal")
             .withColumn("growth", F.ln(price) - F.ln(F.lag(price).over(by_time)))
             .withColumn("held", F.lag("trend_signal").over(by_time).eqNullSafe("Bullish")))
    steps = (steps.withColumn("entered", F.col("held") & ~F.lag("held", 1, False).over(by_time))
             .withColumn("value", F.sum(F.when(F.col("held"), F.col("growth")).otherwise(0.0)).over(so_far)))
    # The first row has no step yet: its value is the starting 1.
    fall = F.col("value") - F.max("value").over(so_far)
    return steps.withColumn("fall", fall).groupBy("symbol").agg(
        (F.count("*") - 1).alias("n_steps"), F.count_if("held").alias("n_held"), F.count_if("entered").alias("n_entries"),
        F.exp(F.max_by("value", "price_timestamp")).alias("strategy_growth"),
        (F.max_by("price_usd", "price_timestamp") / F.min_by("price_usd", "price_timestamp")).alias("hold_growth"),
        F.exp(F.min("fall")).alias("trough_ratio"))
