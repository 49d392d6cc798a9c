"""Hourly OHLCV candles from the raw trade feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.functions import hour_floor

CANDLE_COLUMNS = ["symbol", "open_time", "open", "high", "low", "close", "volume", "close_time"]
# A finished one-hour candle closes 59 minutes 59.999 seconds after it opens.
_HOUR_LAST = "INTERVAL '0 00:59:59.999' DAY TO SECOND"


def close_time_of(open_time: F.Column) -> F.Column:
    """Closing time of a finished one-hour candle: open time plus 59:59.999."""
    return open_time + F.expr(_HOUR_LAST)


def distinct_trades(ticks: DataFrame) -> DataFrame:
    """One row per ``tick_id`` among the rows with a price and a quantity.

    Of copies, redeliveries and differing rows under one id, the one with the
    smallest trade time counts, then symbol, price and quantity; when it landed
    does not matter. Copies collapse in each task before the shuffle on
    ``tick_id``, which spreads evenly even when one pair holds most trades.
    """
    complete = ticks.where(F.col("price").isNotNull() & F.col("quantity").isNotNull())
    counted = F.min(F.struct("ts", "symbol", "price", "quantity")).alias("_t")
    return complete.groupBy("tick_id").agg(counted).select("tick_id", "_t.*")


def hourly_candles(trades: DataFrame) -> DataFrame:
    """Tumbling one-hour OHLCV candles per pair from distinct trades.

    open is the earliest trade by time (ties: smallest tick_id), close the
    latest (ties: greatest tick_id). All aggregates combine partially before
    the shuffle on (symbol, hour), so a hot pair costs one small partial row
    per task and hour.
    """
    order = F.struct("ts", "tick_id")
    bars = (trades.groupBy("symbol", hour_floor("ts").alias("open_time"))
            .agg(F.min_by("price", order).alias("open"),
                 F.max("price").alias("high"),
                 F.min("price").alias("low"),
                 F.max_by("price", order).alias("close"),
                 F.sum("quantity").alias("volume")))
    return bars.withColumn("close_time", close_time_of(F.col("open_time"))).select(*CANDLE_COLUMNS)


def hourly_candles_from_ticks(ticks: DataFrame) -> DataFrame:
    """Candles from the raw feed, each trade counted once."""
    return hourly_candles(distinct_trades(ticks))


def trades_of_hours(ticks: DataFrame, hours: DataFrame) -> DataFrame:
    """The distinct trades that may count in some ``hours`` (symbol, open_time), from all rows under their ids.

    Rows under one id can lie in different hours, so ids are looked up first;
    only rows of those ids are then sorted out.
    """
    ids = (ticks.withColumn("open_time", hour_floor("ts")).join(hours, ["symbol", "open_time"], "left_semi")
           .select("tick_id").distinct())
    return distinct_trades(ticks.join(ids, "tick_id", "left_semi"))
