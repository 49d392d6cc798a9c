"""Streaming ingest of landed candle pages into a keyed candle table.

Pages are read as a file stream with a declared schema. Each micro-batch is
decoded, its rejected pages are written apart, and its winning candle per
(symbol, open_time) is appended as one batch of a keyed table. A key's stored
candle is the one from the page fetched last (then the greater page_id); the
same rule picks the winner within a batch and across batches when the table
is read, so the result does not depend on micro-batch boundaries or file
arrival order, and a replayed micro-batch (same batch id) rewrites the same
files. The checkpoint records which files were processed, so a restart
continues where the previous run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickforge import settings
from tickforge.operators.candles import CANDLE_COLUMNS
from tickforge.sources import payloads, schemas
from tickforge.sources.tables import read_or_empty

_VERSION_COLUMNS = CANDLE_COLUMNS + ["fetched_at", "page_id"]
_VERSION_SCHEMA = T.StructType(
    list(schemas.RAW_KLINES.fields)
    + [T.StructField("fetched_at", T.TimestampNTZType()), T.StructField("page_id", T.LongType())])
_REJECT_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("symbol", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()), T.StructField("http_status", T.IntegerType()),
    T.StructField("reason", T.StringType())])


def page_stream(spark: SparkSession, landing: str, file_glob: str = "*",
                files_per_batch: int = settings.FILES_PER_BATCH) -> DataFrame:
    """Landed candle pages as a stream of arriving parquet files."""
    return (spark.readStream.schema(schemas.KLINE_PAGES).option("pathGlobFilter", file_glob)
            .option("maxFilesPerTrigger", files_per_batch).parquet(landing))


def _winners(candles: DataFrame) -> DataFrame:
    """Per (symbol, open_time), the candle of the latest fetched page (then greater page_id)."""
    latest = Window.partitionBy("symbol", "open_time").orderBy(F.col("fetched_at").desc(),
                                                              F.col("page_id").desc())
    return (candles.withColumn("_rn", F.row_number().over(latest)).where(F.col("_rn") == 1)
            .drop("_rn"))


def _write_micro_batch(store_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        classified = payloads.classify_kline_pages(batch).persist()
        try:
            (classified.where(F.col("reason").isNotNull())
             .select("page_id", "symbol", "fetched_at", "http_status", "reason")
             .write.mode("overwrite").parquet(f"{store_dir}/rejected/batch_id={batch_id}"))
            candles = payloads.explode_candles(classified).select(*_VERSION_COLUMNS)
            (_winners(candles).write.mode("overwrite")
             .parquet(f"{store_dir}/candles/batch_id={batch_id}"))
        finally:
            classified.unpersist()
    return write


def ingest_pages(spark: SparkSession, landing: str, store_dir: str, checkpoint_dir: str,
                 file_glob: str = "*", files_per_batch: int = settings.FILES_PER_BATCH) -> None:
    """Process every landed page not yet in the checkpoint, then stop."""
    query = (page_stream(spark, landing, file_glob, files_per_batch).writeStream
             .foreachBatch(_write_micro_batch(store_dir))
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def stored_candles(spark: SparkSession, store_dir: str) -> DataFrame:
    """The keyed candle table: per (symbol, open_time), the latest fetched page's candle."""
    versions = read_or_empty(spark, f"{store_dir}/candles", _VERSION_SCHEMA)
    newest = versions.groupBy("symbol", "open_time").agg(
        F.max_by(F.struct(*CANDLE_COLUMNS), F.struct("fetched_at", "page_id")).alias("_c"))
    return newest.select("_c.*").select(*CANDLE_COLUMNS)


def rejected_pages(spark: SparkSession, store_dir: str) -> DataFrame:
    """Pages the stream could not load, with their page_id and reason."""
    return read_or_empty(spark, f"{store_dir}/rejected", _REJECT_SCHEMA)
