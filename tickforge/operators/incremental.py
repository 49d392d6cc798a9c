"""Incremental-load operators: gates, cursors, backfill ranges, candidates and summaries.

These replace per-pair loops: every pair's cursor, candidate candles and row
counts come out of one aggregate or join over all pairs at once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickforge import settings
from tickforge.functions import date_spine, epoch_ms_to_timestamp, timestamp_to_epoch_ms
from tickforge.operators.candles import CANDLE_COLUMNS
from tickforge.session import new_run_dir
from tickforge.sources.payloads import classify_kline_pages, explode_candles
from tickforge.sources.tables import publish_table

FX_ROW_COLUMNS = ["date", "base_currency", "target_currency", "rate"]


def rate_present(raw_fx_rates: DataFrame, today: dt.date) -> DataFrame:
    """One row: how many stored rows are dated ``today`` and whether any is."""
    n = F.count_if(F.col("date") == F.lit(today)).cast("bigint")
    return raw_fx_rates.agg(n.alias("n_rows")).select("n_rows", (F.col("n_rows") > 0).alias("is_present"))


def missing_fx_dates(spark: SparkSession, raw_fx_rates: DataFrame, start: dt.date,
                     today: dt.date) -> DataFrame:
    """Days in ``[start, today)`` with no stored row, whatever its rate or currency."""
    days = date_spine(spark, start, today, "date")
    stored = distinct_keys(raw_fx_rates, "date")
    return days.join(stored, "date", "left_anti")


def high_water_mark(raw_klines: DataFrame) -> DataFrame:
    """Per pair, the latest stored opening time and the stored row count (repeats included)."""
    return raw_klines.groupBy("symbol").agg(F.max("open_time").alias("max_open_time"),
                                           F.count(F.lit(1)).alias("n_rows"))


def distinct_keys(df: DataFrame, column: str) -> DataFrame:
    """The distinct non-NULL values of ``column`` (tradable pairs, stored dates, ...)."""
    return df.where(F.col(column).isNotNull()).select(column).distinct()


def tracked_pairs(target_coins: DataFrame) -> DataFrame:
    """Every stored pair, tradable or not; tracked coins never drop out."""
    return target_coins.select(F.col("binance_symbol").alias("symbol")).distinct()


def resume_cursors(target_coins: DataFrame, raw_klines: DataFrame,
                   start_ms: int = settings.BACKFILL_START_MS) -> DataFrame:
    """Per tracked pair, the epoch-millisecond start of its next candle request.

    The latest stored open time plus 1 ms, or the backfill start for a pair
    without candles. The stored candles are first semi-joined to the small
    tracked-pair list, so the aggregate only sees tracked pairs.
    """
    pairs = tracked_pairs(target_coins)
    tracked = raw_klines.join(pairs, "symbol", "left_semi")
    latest = tracked.groupBy("symbol").agg(F.max("open_time").alias("_last"))
    cur = pairs.join(latest, "symbol", "left")
    return cur.select("symbol",
                      F.coalesce(timestamp_to_epoch_ms("_last") + F.lit(1),
                                 F.lit(start_ms).cast("bigint")).alias("start_ms"),
                      F.col("_last").isNotNull().alias("has_candles"))


def due_candles(candles: DataFrame, cursors: DataFrame) -> DataFrame:
    """Candles of tracked pairs at or past their cursor, one per (symbol, open_time).

    A key repeated across pages takes the candle of the latest fetched page
    (then the greater page_id). The top-1 per key shuffles on (symbol,
    open_time), so a pair with many pages still spreads.
    """
    due = candles.join(cursors, "symbol").where(F.col("open_time") >= epoch_ms_to_timestamp(F.col("start_ms")))
    by_key = Window.partitionBy("symbol", "open_time").orderBy(F.col("fetched_at").desc(), F.col("page_id").desc())
    return (due.withColumn("_rn", F.row_number().over(by_key)).where(F.col("_rn") == 1)
            .select(*CANDLE_COLUMNS))


def candidate_candles(target_coins: DataFrame, raw_klines: DataFrame, pages: DataFrame,
                      start_ms: int = settings.BACKFILL_START_MS) -> DataFrame:
    """The candles that one sync chooses from, straight from the landed pages.

    The cursors, one row per tracked pair, are written first: they are computed
    once, and Spark knows their size when it chooses the joins.
    """
    cursors = publish_table(resume_cursors(target_coins, raw_klines, start_ms),
                            new_run_dir(raw_klines.sparkSession, "resume_cursors"))
    tracked = pages.join(cursors.select("symbol"), "symbol", "left_semi")
    return due_candles(explode_candles(classify_kline_pages(tracked)), cursors)


def earliest_candidates(candidates: DataFrame, n: int) -> DataFrame:
    """Each pair's ``n`` earliest candidates with their rank (1 = earliest).

    The rank filter sits right on the window, so Spark keeps at most ``n`` rows
    per pair in every task before the shuffle on symbol: a hot pair moves ``n``
    rows per task, not its whole backlog.
    """
    by_time = Window.partitionBy("symbol").orderBy("open_time")
    return (candidates.withColumn("rank", F.row_number().over(by_time))
            .where(F.col("rank") <= n))


def candles_to_load(candidates: DataFrame, page_limit: int = settings.PAGE_LIMIT) -> DataFrame:
    """The earliest ``page_limit`` candidates per pair: what one sync run loads."""
    return earliest_candidates(candidates, page_limit).select(*CANDLE_COLUMNS)


def candle_backlog(candidates: DataFrame, page_limit: int = settings.PAGE_LIMIT) -> DataFrame:
    """Per pair with candidates: pending, loaded and left-over counts and the next open time.

    The last candle of the page is found among each pair's earliest candidates;
    the next open time is the smallest after it, a partial aggregate like the
    counts.
    """
    page_end = candles_to_load(candidates, page_limit).groupBy("symbol").agg(F.max("open_time").alias("_end"))
    counts = candidates.join(page_end, "symbol").groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_pending"),
        F.min(F.when(F.col("open_time") > F.col("_end"), F.col("open_time"))).alias("next_open_time"))
    limit = F.lit(page_limit).cast("bigint")
    return counts.select(
        "symbol", "n_pending",
        F.least(F.col("n_pending"), limit).alias("n_loaded"),
        F.greatest(F.col("n_pending") - limit, F.lit(0).cast("bigint")).alias("n_left"),
        "next_open_time")


def load_summary(target_coins: DataFrame, loaded: DataFrame, rejected: DataFrame) -> DataFrame:
    """Per tracked pair: rows loaded by the run (0 when none) and rejected status-200 pages.

    ``rejected`` is the run's quarantine list (page_id, symbol, http_status, reason).
    """
    pairs = tracked_pairs(target_coins)
    counts = loaded.groupBy("symbol").agg(F.count(F.lit(1)).alias("_n"))
    rejected = (rejected.where((F.col("http_status") == 200) & (F.col("reason") == "unparseable"))
                .groupBy("symbol").agg(F.count(F.lit(1)).alias("_r")))
    out = pairs.join(counts, "symbol", "left").join(rejected, "symbol", "left")
    return out.select("symbol", F.coalesce("_n", F.lit(0).cast("bigint")).alias("n_rows"),
                      F.coalesce("_r", F.lit(0).cast("bigint")).alias("n_rejected_pages"))


def latest_per_day(rates: DataFrame) -> DataFrame:
    """One rate per ``date``: the response fetched last (then the greater response_id)."""
    w = Window.partitionBy("date").orderBy(F.col("fetched_at").desc(), F.col("response_id").desc())
    return rates.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
