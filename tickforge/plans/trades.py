"""The trade feed enriched with rates and with the signals known when each trade was made."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.functions import hour_floor
from tickforge.operators.candles import distinct_trades
from tickforge.operators.joins import join_daily_fx
from tickforge.operators.last_known import join_last_known

TRADE_COLUMNS = ["tick_id", "symbol", "ts", "price", "quantity", "value_ngn", "signal_timestamp", "moving_avg_7d_usd",
                 "rsi_14h", "trend_signal"]


def trades_with_signals(ticks: DataFrame, signals: DataFrame, fx: DataFrame) -> DataFrame:
    """Each trade once, with its value in NGN and its pair's latest signals at the time.

    An hour's signals are known once the hour has ended, so a later candle
    never changes an earlier trade. Trades before a pair's first signal, and
    those of pairs without any, keep NULLs; so does the value on a day without a rate.
    """
    known = F.struct(F.col("price_timestamp").alias("signal_timestamp"), "moving_avg_7d_usd", "rsi_14h", "trend_signal")
    facts = signals.select("symbol", (F.col("price_timestamp") + F.expr("INTERVAL 1 HOUR")).alias("known_at"), known.alias("known"))
    # Hours with trades show in two columns of the raw feed, before trades are sorted out.
    slots = ticks.select("symbol", hour_floor("ts").alias("slot"))
    trades = join_last_known(distinct_trades(ticks), facts, "symbol", "ts", slots)
    value = F.col("price") * F.col("quantity") * F.col("usd_ngn_rate")
    return join_daily_fx(trades, fx, "ts").select("*", "known.*", value.alias("value_ngn")).select(*TRADE_COLUMNS)
