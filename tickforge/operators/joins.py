"""Joins against small dimension tables, broadcast by Spark when their size allows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.functions import calendar_day


def join_daily_fx(prices: DataFrame, fx: DataFrame, ts_col: str = "price_timestamp") -> DataFrame:
    """Left join each candle to the rate stored for its UTC calendar day.

    Exact day only: a day without a rate keeps its candles with a NULL rate;
    nothing is carried forward. ``fx`` holds one row per ``fx_date``.
    """
    rates = fx.select(F.col("fx_date").alias("_fx_date"),
                                         F.col("usd_ngn_rate"))
    joined = prices.join(rates, calendar_day(F.col(ts_col)) == F.col("_fx_date"), "left")
    return joined.drop("_fx_date")


def join_coin_metadata(prices: DataFrame, coins: DataFrame) -> DataFrame:
    """Left join candles to coin name and rank by pair symbol (case-sensitive).

    Pairs without a coin get a NULL name and rank. ``coins`` is the staged coin
    table keyed by pair; copies of a key collapse so no candle is duplicated.
    """
    meta = coins.select("symbol", "coin_name", "market_cap_rank").distinct()
    return prices.join(meta, "symbol", "left")
