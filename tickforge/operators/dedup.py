"""Keep one version per key of the stored candle and FX tables.

Parquet has no primary keys, so repeated loads leave several versions of a key.
Each dedup is a ranked top-1 per key with a full, deterministic tie-break.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_candle_version(prices: DataFrame, symbol: str = "symbol",
                          ts: str = "price_timestamp") -> DataFrame:
    """One row per (symbol, hour): greatest close_time, then greatest close, high,
    low, open and volume (NULL lowest); exact repeats collapse.

    The top-1 filter sits right on the window, so Spark keeps one row per key
    in every task before it shuffles on (symbol, hour): a key repeated by a
    flood of copies costs one row per task, never one task holding the flood.
    Later per-pair windows shuffle the deduplicated rows again on symbol; a
    pair then holds one row per hour, so its partition stays bounded.
    """
    order = [F.col("close_time").desc_nulls_last(),
             F.col("price_usd").desc_nulls_last(),
             F.col("high_price").desc_nulls_last(),
             F.col("low_price").desc_nulls_last(),
             F.col("open_price").desc_nulls_last(),
             F.col("volume_crypto").desc_nulls_last()]
    w = Window.partitionBy(symbol, ts).orderBy(*order)
    return (prices.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1)
            .drop("_rn"))


def latest_fx_version(rates: DataFrame) -> DataFrame:
    """One row per ``fx_date``: greatest ``loaded_at``, then greatest rate."""
    w = Window.partitionBy("fx_date").orderBy(F.col("loaded_at").desc_nulls_last(),
                                              F.col("usd_ngn_rate").desc_nulls_last(),
                                              F.col("target_currency").desc_nulls_last())
    return (rates.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1)
            .drop("_rn"))
