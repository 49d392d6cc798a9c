"""Repairing the stored hourly history from landed pages and the trade feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.operators.audits import hourly_gaps
from tickforge.operators.candles import CANDLE_COLUMNS, close_time_of, hourly_candles, trades_of_hours
from tickforge.operators.dedup import latest_candle_version
from tickforge.plans.models import rename_prices
from tickforge.session import new_run_dir
from tickforge.sources.payloads import decode_kline_pages
from tickforge.sources.table_store import TableStore
from tickforge.sources.tables import publish_table

_KEY = ["symbol", "open_time"]
_VALUES = ["open", "high", "low", "close", "volume", "close_time"]


def _unfinished(open_time: str = "open_time") -> F.Column:
    """The candle was taken before its hour's last millisecond."""
    return F.col("close_time") < close_time_of(F.col(open_time))


def damaged_candles(raw_klines: DataFrame) -> DataFrame:
    """Hours that are missing inside a pair's history, and latest versions that are unfinished or lack a value.

    Stored values are kept beside the ``problem``; a missing hour has none.
    """
    hours = F.explode(F.sequence("gap_start", "gap_end", F.expr("INTERVAL 1 HOUR")))
    missing = hourly_gaps(raw_klines).select("symbol", hours.alias("open_time"), F.lit("missing").alias("problem"))
    stored = latest_candle_version(rename_prices(raw_klines)).select(
        "symbol", F.col("price_timestamp").alias("open_time"), F.col("open_price").alias("open"), F.col("high_price").alias("high"),
        F.col("low_price").alias("low"), F.col("price_usd").alias("close"), F.col("volume_crypto").alias("volume"), "close_time")
    incomplete = F.greatest(*[F.col(name).isNull() for name in _VALUES[:-1]])
    problem = F.when(_unfinished(), "unfinished").when(incomplete, "incomplete")
    return stored.withColumn("problem", problem).where("problem IS NOT NULL").unionByName(missing, True)


def page_candles(pages: DataFrame, hours: DataFrame) -> DataFrame:
    """For some ``hours``, the candle of the page fetched last (then the greater page_id, then the later position)."""
    wanted = decode_kline_pages(pages.join(hours.select("symbol").distinct(), "symbol", "left_semi")).join(hours, _KEY, "left_semi")
    newest = F.max_by(F.struct(*_VALUES), F.struct("fetched_at", "page_id", "position"))
    return wanted.groupBy(*_KEY).agg(newest.alias("candle")).select(*_KEY, "candle.*")


def repair_candle_history(store: TableStore, pages: DataFrame, ticks: DataFrame) -> DataFrame:
    """Replace damaged candles of the stored table, or add missing ones, and list them all with their ``source``.

    A candle is taken whole from the landed ``pages`` if it is finished there, else from the trades of
    its hour. Those with neither source stay as they are and are all that a
    second run lists. Only the damaged hours of pages and trades are worked out; the
    list of these hours is written first, so that Spark knows its size.
    """
    spark = store.spark
    damaged = publish_table(damaged_candles(store.read("raw_klines")), new_run_dir(spark, "damaged_candles"))
    hours = damaged.select(*_KEY)
    landed = page_candles(pages, hours).where(~_unfinished())
    traded = hourly_candles(trades_of_hours(ticks, hours)).join(hours, _KEY, "left_semi")
    candidates = {"pages": landed, "trades": traded}
    found = damaged.select(*_KEY, "problem", F.struct(*_VALUES).alias("stored"))
    for source, candles in candidates.items():
        found = found.join(candles.select(*_KEY, F.struct(*_VALUES).alias(source)), _KEY, "left")
    source = F.coalesce(*[F.when(F.col(name).isNotNull(), F.lit(name)) for name in candidates])
    report = publish_table(found.select(*_KEY, "problem", source.alias("source"), F.coalesce(*candidates, "stored").alias("candle"))
                           .select(*_KEY, "problem", "source", "candle.*"), new_run_dir(spark, "repaired_candles"))
    store.upsert("raw_klines", report.where("source IS NOT NULL").select(*CANDLE_COLUMNS))
    store.commit()
    return report
