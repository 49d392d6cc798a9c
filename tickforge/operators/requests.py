"""Planning of the requests that complete the stored history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge import settings
from tickforge.functions import hour_floor, iso_date, timestamp_literal, timestamp_to_epoch_ms
from tickforge.operators.incremental import missing_fx_dates, tracked_pairs

_HOUR_MS = 3_600_000


def missing_hours(raw_klines: DataFrame, target_coins: DataFrame, start: dt.datetime, now: dt.datetime) -> DataFrame:
    """Hours of tracked pairs (``symbol``, ``open_time``) before ``now`` without a finished candle.

    A pair's hours begin with its first stored candle, or at ``start`` if it has none.
    """
    pairs = tracked_pairs(target_coins)
    stored = raw_klines.select("symbol", "open_time", "close_time").join(pairs, "symbol", "left_semi")
    first = pairs.join(stored.groupBy("symbol").agg(F.min("open_time").alias("first")), "symbol", "left").select(
        "symbol", F.coalesce("first", timestamp_literal(start)).alias("first")).where(F.col("first") < timestamp_literal(now))
    hours = first.select("symbol", "first", F.explode(F.sequence(
        hour_floor("first"), timestamp_literal(now), F.expr("INTERVAL 1 HOUR"))).alias("open_time"))
    finished = stored.where(F.col("close_time") >= F.col("open_time") + F.expr("INTERVAL '59:59.999' MINUTE TO SECOND"))
    return (hours.where((F.col("open_time") >= F.col("first")) & (F.col("open_time") < timestamp_literal(now)))
            .join(finished, ["symbol", "open_time"], "left_anti").select("symbol", "open_time"))


def candle_requests(missing: DataFrame, page_limit: int = settings.PAGE_LIMIT) -> DataFrame:
    """The fewest requests of ``page_limit`` hours that cover each pair's ``missing`` hours.

    Each starts at the first hour that those before it leave open, which no
    other choice can better. A pair's missing hours are held as one array: 8
    bytes for each hour of its history at most.
    """
    span = F.lit(page_limit * _HOUR_MS)
    hours = missing.groupBy("symbol").agg(F.array_sort(F.collect_list(timestamp_to_epoch_ms("open_time"))).alias("hours"))
    starts = F.aggregate("hours", F.array().cast("array<bigint>"), lambda found, hour: F.when(
        hour < F.try_element_at(found, F.lit(-1)) + span, found).otherwise(F.concat(found, F.array(hour))))
    covered = F.filter("hours", lambda hour: (hour >= F.col("start_ms")) & (hour < F.col("start_ms") + span))
    return hours.select("symbol", "hours", F.explode(starts).alias("start_ms")).select(
        "symbol", "start_ms", F.size(covered).cast("bigint").alias("n_missing"))


def plan_requests(raw_klines: DataFrame, target_coins: DataFrame, raw_fx_rates: DataFrame,
                  start: dt.date = settings.BACKFILL_START, today: dt.date = settings.TODAY) -> DataFrame:
    """What the loader must fetch so that no tracked hour and no FX day before or on ``today`` is missing."""
    midnight = dt.time()
    missing = missing_hours(raw_klines, target_coins, dt.datetime.combine(start, midnight), dt.datetime.combine(today, midnight))
    candles = candle_requests(missing).select(F.lit("candles").alias("kind"), F.col("symbol").alias("target"), "start_ms", "n_missing")
    days = missing_fx_dates(raw_fx_rates.sparkSession, raw_fx_rates, start, today + dt.timedelta(days=1))
    kind = F.when(F.col("date") == F.lit(today), "fx_spot").otherwise("fx_archive")
    return candles.unionByName(days.select(
        kind.alias("kind"), iso_date("date").alias("target"),
        timestamp_to_epoch_ms(F.col("date").cast("timestamp_ntz")).alias("start_ms"), F.lit(1).cast("bigint").alias("n_missing")))
