"""Audits of the stored tables: repeated keys, gaps and rows that lose their joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickforge.functions import calendar_day, timestamp_to_epoch_ms

_HOUR_MS = 3_600_000


def duplicate_candle_keys(raw_klines: DataFrame) -> DataFrame:
    """Stored (symbol, open_time) keys held by more than one row.

    ``n_records`` counts rows (exact repeats included), ``n_versions`` distinct
    rows over all eight columns (NULL equal to NULL), ``n_close_times``
    distinct close times. Copies collapse in a partial aggregate before the
    first shuffle, so a key repeated many times never lands whole in one
    task; the second aggregate sees one row per version.
    """
    cols = raw_klines.columns
    versions = raw_klines.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    per_key = versions.groupBy("symbol", "open_time").agg(
        F.sum("_n").alias("n_records"),
        F.count(F.lit(1)).alias("n_versions"),
        F.count_distinct("close_time").alias("n_close_times"))
    return per_key.where(F.col("n_records") > 1)


def fx_duplicate_dates(raw_fx_rates: DataFrame) -> DataFrame:
    """Stored FX days held by more than one row, with the number of distinct rates."""
    per_day = raw_fx_rates.groupBy("date").agg(F.count(F.lit(1)).alias("n_records"),
                                               F.count_distinct("rate").alias("n_rates"))
    return per_day.where(F.col("n_records") > 1)


def hourly_gaps(raw_klines: DataFrame) -> DataFrame:
    """Missing hours inside each pair's stored history.

    Per pair, consecutive distinct opening times more than an hour apart give
    one gap from the first to the last missing hour. Time before the first or
    after the last candle is not a gap. Repeats collapse in a partial
    aggregate before the first shuffle; the ordered window then sees one row
    per pair and hour.
    """
    hours = raw_klines.select("symbol", "open_time").distinct()
    w = Window.partitionBy("symbol").orderBy("open_time")
    with_prev = hours.withColumn("_prev", F.lag("open_time").over(w))
    prev_ms = timestamp_to_epoch_ms("_prev")
    next_ms = timestamp_to_epoch_ms("open_time")
    gaps = with_prev.where(F.col("_prev").isNotNull()
                           & (F.col("open_time") - F.col("_prev") > F.expr("INTERVAL 1 HOUR")))
    start = F.col("_prev") + F.expr("INTERVAL 1 HOUR")
    end = F.col("open_time") - F.expr("INTERVAL 1 HOUR")
    span_ms = next_ms - prev_ms - F.lit(2 * _HOUR_MS)
    return gaps.select("symbol", start.alias("gap_start"), end.alias("gap_end"),
                       (F.floor(span_ms / F.lit(_HOUR_MS)) + 1).cast("bigint").alias("missing_hours"))


def candles_without_rate(hourly: DataFrame) -> DataFrame:
    """Days whose candles have no NGN price because no rate is stored for the day."""
    missing = hourly.where(F.col("usd_ngn_rate").isNull())
    return missing.groupBy(calendar_day("price_timestamp").alias("price_date")).agg(
        F.count(F.lit(1)).alias("n_candles"),
        F.count_distinct("symbol").alias("n_pairs"))


def candles_without_coin(prices: DataFrame, coins: DataFrame) -> DataFrame:
    """Pairs with staged candles but no coin row, with their candle count and time span.

    ``prices`` has one row per (symbol, price_timestamp); ``coins`` is keyed by pair.
    """
    known = coins.select("symbol").distinct()
    orphans = prices.join(known, "symbol", "left_anti")
    return orphans.groupBy("symbol").agg(F.count(F.lit(1)).alias("n_candles"),
                                         F.min("price_timestamp").alias("first_open_time"),
                                         F.max("price_timestamp").alias("last_open_time"))


def null_price_candles(prices: DataFrame) -> DataFrame:
    """Staged candles whose winning version has a NULL USD close."""
    return prices.where(F.col("price_usd").isNull()).select("symbol", "price_timestamp",
                                                            "close_time")
