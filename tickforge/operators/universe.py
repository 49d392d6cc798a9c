"""Choosing the tracked coin universe from landed exchange and listing payloads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickforge import settings
from tickforge.functions import age, timestamp_literal
from tickforge.sources.payloads import decode_market_listing, latest_response, tradable_pairs
from tickforge.sources.tables import upsert

TARGET_COIN_COLUMNS = ["coin_id", "name", "symbol", "binance_symbol", "rank", "image_url",
                       "updated_at"]
SELECTED_COLUMNS = ["position", "coin_id", "name", "symbol", "binance_symbol", "rank", "image_url"]


def refresh_due(target_coins: DataFrame, now: dt.datetime,
                ttl_hours: int = settings.REFRESH_TTL_HOURS) -> DataFrame:
    """One row: the newest ``updated_at`` and whether a refresh is due.

    Due when the table is empty or its newest row is at least ``ttl_hours`` old.
    """
    last = target_coins.agg(F.max("updated_at").alias("last_updated"))
    due = (F.col("last_updated").isNull()
           | (age(now, "last_updated") >= F.expr(f"INTERVAL {int(ttl_hours)} HOURS")))
    return last.select("last_updated", due.alias("is_due"))


def is_refresh_due(target_coins: DataFrame, now: dt.datetime,
                   ttl_hours: int = settings.REFRESH_TTL_HOURS) -> bool:
    """The refresh gate as a Python bool (one aggregated row reaches the driver)."""
    return bool(refresh_due(target_coins, now, ttl_hours).first()["is_due"])


def select_top_coins(responses: DataFrame, depth: int = settings.LISTING_DEPTH,
                     k: int = settings.TOP_COINS, quote: str = settings.QUOTE_ASSET) -> DataFrame:
    """Up to ``k`` coins of the latest listing whose ``quote`` pair is tradable.

    The listing's first ``depth`` entries are taken in response order, not by
    rank; of entries sharing a pair the earliest counts; then the first ``k``.
    Fewer than ``k`` rows may result.
    """
    listing = decode_market_listing(latest_response(responses, "market_listing"), quote)
    listing = listing.where(F.col("position") < depth)
    pairs = tradable_pairs(responses, quote).withColumnRenamed("symbol", "binance_symbol")
    candidates = listing.join(F.broadcast(pairs), "binance_symbol", "left_semi")
    first_of_pair = Window.partitionBy("binance_symbol").orderBy("position")
    unique = (candidates.withColumn("_rn", F.row_number().over(first_of_pair))
              .where(F.col("_rn") == 1).drop("_rn"))
    return unique.orderBy("position").limit(k).select(*SELECTED_COLUMNS)


def chosen_coins(responses: DataFrame, now: dt.datetime, **kwargs) -> DataFrame:
    """The selected coins as ``target_coins`` rows stamped with ``now``."""
    top = select_top_coins(responses, **kwargs)
    return top.withColumn("updated_at", timestamp_literal(now)).select(*TARGET_COIN_COLUMNS)


def refresh_universe(target_coins: DataFrame, responses: DataFrame, now: dt.datetime,
                     ttl_hours: int = settings.REFRESH_TTL_HOURS) -> DataFrame:
    """The coin table after one refresh.

    When not due the table is returned unchanged. Otherwise chosen coins
    replace stored rows of the same pair and new pairs are added; coins that
    drop out of the listing stay, with their old rank.
    """
    if not is_refresh_due(target_coins, now, ttl_hours):
        return target_coins.select(*TARGET_COIN_COLUMNS)
    chosen = chosen_coins(responses, now)
    return upsert(target_coins.select(*TARGET_COIN_COLUMNS), chosen, ["binance_symbol"],
                  batch_is_small=True)


def universe_changes(target_coins: DataFrame, responses: DataFrame, now: dt.datetime,
                     ttl_hours: int = settings.REFRESH_TTL_HOURS) -> DataFrame:
    """Audit of one refresh: each stored or chosen pair is kept, replaced or added."""
    stored = target_coins.select("binance_symbol", F.col("rank").alias("old_rank"),
                                 F.lit(True).alias("_stored")).distinct()
    if is_refresh_due(target_coins, now, ttl_hours):
        chosen = select_top_coins(responses)
    else:
        chosen = select_top_coins(responses).limit(0)
    chosen = chosen.select("binance_symbol", F.col("rank").alias("new_rank"),
                           F.lit(True).alias("_chosen"))
    both = stored.join(chosen, "binance_symbol", "full_outer")
    change = (F.when(F.col("_stored").isNull(), F.lit("added"))
              .when(F.col("_chosen").isNull(), F.lit("kept"))
              .otherwise(F.lit("replaced")))
    return both.select("binance_symbol", change.alias("change"),
                       F.when(F.col("_stored").isNotNull(), F.col("old_rank")).alias("old_rank"),
                       F.when(F.col("_chosen").isNotNull(), F.col("new_rank")).alias("new_rank"))


def coin_history(responses: DataFrame, quote: str = settings.QUOTE_ASSET) -> DataFrame:
    """The versions of each coin's name, pair and rank over all landed listings, with the time span in which they held.

    A version lasts until the coin is listed with other values; a listing that
    omits the coin ends nothing. Values that return start a new version. Of a
    coin listed twice in one response the first position counts.
    """
    values = F.struct("name", "binance_symbol", "rank")
    entries = (decode_market_listing(responses, quote).where("coin_id IS NOT NULL").groupBy("coin_id", "response_id")
               .agg(F.min_by(F.struct("updated_at", values.alias("held")), "position").alias("entry"))
               .select("coin_id", "response_id", "entry.*"))
    by_time = Window.partitionBy("coin_id").orderBy("updated_at", "response_id")
    changed = ~F.col("held").eqNullSafe(F.lag("held").over(by_time))
    versions = (entries.withColumn("_changed", changed.cast("int")).withColumn("version", F.sum("_changed").over(by_time).cast("int"))
                .groupBy("coin_id", "version")
                .agg(F.first("held").alias("held"), F.count("*").alias("n_listings"), F.min("updated_at").alias("valid_from")))
    following = F.lead("valid_from").over(Window.partitionBy("coin_id").orderBy("version"))
    return versions.withColumn("valid_to", following).select("coin_id", "version", "held.*", "n_listings", "valid_from", "valid_to")
