"""Streaming hourly candles from the trade feed.

Trades may land in any order, however late, and more than once. The trades that
count are stored by the day they were made, beside an index from trade id to
day. A micro-batch looks up its ids there, so it reads only the days that it
changes: those of its trades, and those of earlier rows under the same ids,
which it may replace. The hours it touches are then rebuilt with the batch
job's own functions and go into a keyed table; an hour left without trades is
stored without prices and not read. The checkpoint holds the files done, and a
replayed micro-batch overwrites what it wrote, so a restart continues exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickforge import settings
from tickforge.functions import hour_floor
from tickforge.operators.candles import CANDLE_COLUMNS, distinct_trades, hourly_candles
from tickforge.sources import schemas
from tickforge.sources.store import KeyedTable
from tickforge.sources.tables import publish_table, read_or_empty

_TRADE = ["tick_id", "ts", "symbol", "price", "quantity"]
_STORED_TRADE = T.StructType([schemas.TICKS[name] for name in _TRADE]
                             + [T.StructField("batch_id", T.LongType()), T.StructField("day", T.DateType())])
_STORED_ID = T.StructType([schemas.TICKS["tick_id"], T.StructField("on_day", T.DateType()),
                           T.StructField("batch_id", T.LongType()), T.StructField("id_range", T.LongType())])
# Trade ids whose days are stored together. Ids grow with time, so a micro-batch needs few ranges.
IDS_PER_RANGE = 10_000_000


def trade_stream(spark: SparkSession, landing: str, file_glob: str = "*",
                 files_per_batch: int = settings.FILES_PER_BATCH) -> DataFrame:
    """Landed trades as a stream of arriving parquet files."""
    return (spark.readStream.schema(schemas.TICKS).option("pathGlobFilter", file_glob)
            .option("maxFilesPerTrigger", files_per_batch).parquet(landing))


def _candle_table(spark: SparkSession, store_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{store_dir}/candles", schemas.RAW_KLINES, ["symbol", "open_time"])


def stored_candles(spark: SparkSession, store_dir: str) -> DataFrame:
    """The candles of all trades processed so far."""
    return _candle_table(spark, store_dir).read().where(F.col("open").isNotNull())


def _values(rows: DataFrame, column: str) -> list:
    """The distinct values of a partition column: days or ranges of ids, which are few."""
    return [row[0] for row in rows.select(column).distinct().collect()]


class TradeStore:
    """The trades that count so far, one row per id, by day and micro-batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def _stored(self, name: str, schema: T.StructType, before: int) -> DataFrame:
        return read_or_empty(self.spark, f"{self.root}/{name}", schema).where(F.col("batch_id") < before)

    def on_days(self, days: list, before: int) -> DataFrame:
        """The trades of some ``days`` as of micro-batch ``before``: the last row stored of each id, unless it has moved away."""
        rows = self._stored("trades", _STORED_TRADE, before).where(F.col("day").isin(days))
        last = rows.groupBy("day", "tick_id").agg(F.max_by(F.struct(*_TRADE[1:]), "batch_id").alias("trade"))
        return last.select("tick_id", "trade.*").where(F.col("price").isNotNull())

    def add(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Store what ``batch`` changes and return the hours (symbol, open_time) that it touches."""
        new = publish_table(distinct_trades(batch).withColumn("id_range", F.floor(F.col("tick_id") / IDS_PER_RANGE)),
                            f"{self.root}/landed/batch_id={batch_id}")
        places = (self._stored("ids", _STORED_ID, batch_id).where(F.col("id_range").isin(_values(new, "id_range")))
                  .join(new.select("tick_id"), "tick_id", "left_semi"))
        held = self.on_days(_values(places, "on_day"), batch_id).select("tick_id", F.struct(*_TRADE[1:]).alias("held"))
        changes = (new.select("tick_id", F.struct(*_TRADE[1:]).alias("trade")).join(held, "tick_id", "left")
                   .where("held IS NULL OR trade < held"))
        changes = publish_table(changes, f"{self.root}/changes/batch_id={batch_id}")
        counted = changes.select("tick_id", "trade.*")
        replaced = changes.where("held IS NOT NULL").select("tick_id", "trade", "held.*")
        # A row without a price tells that the trade has moved to another day.
        moved = replaced.where("to_date(ts) <> to_date(trade.ts)").withColumn("price", F.lit(None).cast("double"))
        stored = counted.unionByName(moved.select(*_TRADE)).withColumn("day", F.to_date("ts"))
        stored.write.mode("overwrite").partitionBy("day").parquet(f"{self.root}/trades/batch_id={batch_id}")
        (counted.select("tick_id", F.to_date("ts").alias("on_day"), F.floor(F.col("tick_id") / IDS_PER_RANGE).alias("id_range"))
         .write.mode("overwrite").partitionBy("id_range").parquet(f"{self.root}/ids/batch_id={batch_id}"))
        return counted.unionByName(replaced.select(*_TRADE)).select("symbol", hour_floor("ts").alias("open_time")).distinct()


def rebuilt_hours(store: TradeStore, hours: DataFrame, batch_id: int) -> DataFrame:
    """Candles of some ``hours`` from the trades stored up to a micro-batch; NULL prices for an hour that lost its last trade."""
    days = _values(hours.select(F.to_date("open_time").alias("day")), "day")
    trades = store.on_days(days, batch_id + 1).withColumn("open_time", hour_floor("ts"))
    candles = hourly_candles(trades.join(hours, ["symbol", "open_time"], "left_semi"))
    return hours.join(candles, ["symbol", "open_time"], "left").select(*CANDLE_COLUMNS)


def stream_hourly_candles(spark: SparkSession, landing: str, store_dir: str, checkpoint_dir: str,
                          file_glob: str = "*", files_per_batch: int = settings.FILES_PER_BATCH) -> None:
    """Process every landed trade file not yet in the checkpoint, then stop."""
    table, trades = _candle_table(spark, store_dir), TradeStore(spark, f"{store_dir}/trade_store")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(rebuilt_hours(trades, trades.add(batch, batch_id), batch_id), batch_id)

    query = (trade_stream(spark, landing, file_glob, files_per_batch).writeStream
             .foreachBatch(upsert)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
