"""The staged models, the joined hourly model and the four marts.

Each function maps DataFrames to a DataFrame, so a mart is one Catalyst plan
from the stored tables: scan, rename, dedup, two broadcast joins, windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickforge import settings
from tickforge.operators.dedup import latest_candle_version, latest_fx_version
from tickforge.operators.indicators import add_signals, fx_rate_change
from tickforge.operators.joins import join_coin_metadata, join_daily_fx

STG_CRYPTO_PRICES = ["symbol", "price_timestamp", "open_price", "high_price", "low_price",
                     "price_usd", "volume_crypto", "close_time"]
STG_FX_RATES = ["fx_date", "usd_ngn_rate", "target_currency"]
STG_COINS = ["coin_id", "coin_name", "symbol", "market_cap_rank", "image_url"]
INT_HOURLY_PRICES = ["symbol", "coin_name", "market_cap_rank", "price_timestamp", "open_price",
                     "high_price", "low_price", "price_usd", "volume_crypto", "usd_ngn_rate",
                     "price_ngn"]
DIM_COINS = ["symbol", "coin_name", "market_cap_rank", "image_url", "is_top_5"]
FCT_FX_RATES = ["fx_date", "usd_ngn_rate", "rate_change"]
FCT_PRICE_HISTORY = ["symbol", "coin_name", "price_timestamp", "open_usd", "high_usd", "low_usd",
                     "close_usd", "open_ngn", "high_ngn", "low_ngn", "close_ngn", "volume_crypto",
                     "usd_ngn_rate"]
DAILY_CANDLES = ["symbol", "coin_name", "price_date", "open_usd", "high_usd", "low_usd", "close_usd",
                 "volume_crypto", "n_hours", "usd_ngn_rate", "close_ngn"]
PAIR_SUMMARY_24H = ["symbol", "coin_name", "last_price_timestamp", "last_price_usd", "last_price_ngn",
                    "price_24h_ago_usd", "change_24h_pct", "high_24h_usd", "low_24h_usd",
                    "volume_24h", "n_candles_24h"]
PAIR_RETURNS = ["symbol", "price_date", "close_usd", "prev_close_usd", "daily_return",
                "realized_volatility", "n_returns"]
FCT_CRYPTO_SIGNALS = ["symbol", "coin_name", "price_timestamp", "price_usd", "price_ngn",
                      "usd_ngn_rate", "volume_crypto", "moving_avg_7d_usd",
                      "hourly_volatility_pct", "rsi_14h", "trend_signal"]


def rename_prices(raw_klines: DataFrame) -> DataFrame:
    """Stored candle columns under the model's names (USDT prices labelled USD)."""
    return raw_klines.select(
        "symbol",
        F.col("open_time").alias("price_timestamp"),
        F.col("open").alias("open_price"),
        F.col("high").alias("high_price"),
        F.col("low").alias("low_price"),
        F.col("close").alias("price_usd"),
        F.col("volume").alias("volume_crypto"),
        "close_time")


def stg_crypto_prices(raw_klines: DataFrame) -> DataFrame:
    """Staged hourly prices: one row per pair and hour, latest version winning.

    NULL prices are kept; the not-null checks report them.
    """
    return latest_candle_version(rename_prices(raw_klines)).select(*STG_CRYPTO_PRICES)


def stg_fx_rates(raw_fx_rates: DataFrame) -> DataFrame:
    """Staged daily rates: one USD to NGN rate per day, latest load winning.

    A stored 0 is kept; days without a row stay absent.
    """
    renamed = raw_fx_rates.select(F.col("date").alias("fx_date"),
                                  F.col("rate").alias("usd_ngn_rate"),
                                  "target_currency", "loaded_at")
    return latest_fx_version(renamed).select(*STG_FX_RATES)


def stg_coins(target_coins: DataFrame) -> DataFrame:
    """Staged coins keyed by trading pair: ``symbol`` is the pair, not the ticker."""
    return target_coins.select(
        "coin_id",
        F.col("name").alias("coin_name"),
        F.col("binance_symbol").alias("symbol"),
        F.col("rank").alias("market_cap_rank"),
        "image_url")


def int_hourly_prices_converted(prices: DataFrame, fx: DataFrame, coins: DataFrame) -> DataFrame:
    """Hourly prices with the same day's rate, coin metadata and the NGN close.

    One row per staged price row: both joins are left joins to tables with one
    row per key, which Spark broadcasts where their size allows.
    """
    joined = join_coin_metadata(join_daily_fx(prices, fx), coins)
    return (joined.withColumn("price_ngn", F.col("price_usd") * F.col("usd_ngn_rate"))
            .select(*INT_HOURLY_PRICES))


def hourly_prices(raw_klines: DataFrame, raw_fx_rates: DataFrame,
                  target_coins: DataFrame) -> DataFrame:
    """The joined hourly model straight from the three stored tables."""
    return int_hourly_prices_converted(stg_crypto_prices(raw_klines), stg_fx_rates(raw_fx_rates),
                                       stg_coins(target_coins))


def top_rank_flag(rank: F.Column, n: int = settings.TOP_RANK) -> F.Column:
    """True for a rank of at most ``n``; a NULL rank is false."""
    return F.coalesce(rank <= F.lit(n), F.lit(False))


def dim_coins(coins: DataFrame) -> DataFrame:
    """Coin dimension with a top-five flag; ranks may repeat and are not keys."""
    return coins.withColumn("is_top_5", top_rank_flag(F.col("market_cap_rank"))).select(*DIM_COINS)


def fct_fx_rates(fx: DataFrame) -> DataFrame:
    """Daily FX mart with the absolute change from the previous stored day."""
    return fx_rate_change(fx).select(*FCT_FX_RATES)


def fct_price_history(hourly: DataFrame) -> DataFrame:
    """All four prices in USD and NGN; volume is not converted."""
    rate = F.col("usd_ngn_rate")
    return hourly.select(
        "symbol", "coin_name", "price_timestamp",
        F.col("open_price").alias("open_usd"),
        F.col("high_price").alias("high_usd"),
        F.col("low_price").alias("low_usd"),
        F.col("price_usd").alias("close_usd"),
        (F.col("open_price") * rate).alias("open_ngn"),
        (F.col("high_price") * rate).alias("high_ngn"),
        (F.col("low_price") * rate).alias("low_ngn"),
        (F.col("price_usd") * rate).alias("close_ngn"),
        "volume_crypto", "usd_ngn_rate")


def fct_crypto_signals(hourly: DataFrame) -> DataFrame:
    """Hourly signals per pair: 168-row mean, volatility, 14-row RSI and trend."""
    return add_signals(hourly).select(*FCT_CRYPTO_SIGNALS)


def daily_candles(hourly: DataFrame) -> DataFrame:
    """Daily OHLCV per pair and UTC day from the joined hourly model.

    open is the first stored hour's open and close the last hour's close (kept
    even when NULL); high and low are the day's extremes, volume the sum and
    ``n_hours`` the number of stored hours. ``close_ngn`` uses the day's rate.
    The input is already partitioned by pair, so the grouping adds no shuffle.
    """
    day = F.to_date("price_timestamp").alias("price_date")
    ts = F.col("price_timestamp")
    daily = hourly.groupBy("symbol", day).agg(
        F.max("coin_name").alias("coin_name"),
        F.min_by("open_price", ts).alias("open_usd"),
        F.max("high_price").alias("high_usd"),
        F.min("low_price").alias("low_usd"),
        F.max_by("price_usd", ts).alias("close_usd"),
        F.sum("volume_crypto").alias("volume_crypto"),
        F.count(F.lit(1)).alias("n_hours"),
        F.max("usd_ngn_rate").alias("usd_ngn_rate"))
    return (daily.withColumn("close_ngn", F.col("close_usd") * F.col("usd_ngn_rate"))
            .select(*DAILY_CANDLES))


def pair_summary_24h(hourly: DataFrame) -> DataFrame:
    """Per pair, the latest price and its last 24 hours, for a market overview.

    The window is the candles opening in (last - 24h, last], where ``last`` is
    the pair's latest stored hour. ``price_24h_ago_usd`` is the close of the
    latest candle opening at or before ``last - 24h`` (NULL without one), and
    ``change_24h_pct`` the percent change from it (NULL when it is NULL or 0).
    The per-pair latest hour is a window over the pair partitioning the
    candles already have, so the summary adds no shuffle.
    """
    last = F.max("price_timestamp").over(Window.partitionBy("symbol"))
    df = hourly.withColumn("_last", last)
    cutoff = F.col("_last") - F.expr("INTERVAL 24 HOURS")
    recent = F.col("price_timestamp") > cutoff
    ts = F.col("price_timestamp")
    summary = df.groupBy("symbol").agg(
        F.max("coin_name").alias("coin_name"),
        F.max("price_timestamp").alias("last_price_timestamp"),
        F.max_by("price_usd", ts).alias("last_price_usd"),
        F.max_by("price_ngn", ts).alias("last_price_ngn"),
        F.max_by(F.when(~recent, F.col("price_usd")), F.when(~recent, ts)).alias("price_24h_ago_usd"),
        F.max(F.when(recent, F.col("high_price"))).alias("high_24h_usd"),
        F.min(F.when(recent, F.col("low_price"))).alias("low_24h_usd"),
        F.sum(F.when(recent, F.col("volume_crypto"))).alias("volume_24h"),
        F.count_if(recent).cast("bigint").alias("n_candles_24h"))
    change = F.try_divide(F.col("last_price_usd") - F.col("price_24h_ago_usd"),
                          F.nullif(F.col("price_24h_ago_usd"), F.lit(0.0))) * F.lit(100.0)
    return summary.withColumn("change_24h_pct", change).select(*PAIR_SUMMARY_24H)


def pair_returns(hourly: DataFrame) -> DataFrame:
    """Per pair and UTC day: close, previous stored day's close, return and realised volatility.

    Hourly returns are close over the previous stored hour's close minus 1, a
    NULL when either close is NULL or the previous close is 0; each return
    belongs to the day of its later hour. ``realized_volatility`` is the square
    root of the day's sum of squared hourly returns and ``n_returns`` their
    count. ``daily_return`` compares the day's last close with the previous
    stored day's last close. One shuffle by pair serves the hourly window, the
    daily grouping and the daily window.
    """
    by_hour = Window.partitionBy("symbol").orderBy("price_timestamp")
    prev = F.lag("price_usd").over(by_hour)
    hourly_return = F.try_divide(F.col("price_usd"), F.nullif(prev, F.lit(0.0))) - F.lit(1.0)
    rows = hourly.select("symbol", "price_timestamp", "price_usd",
                         hourly_return.alias("_r"), F.to_date("price_timestamp").alias("price_date"))
    daily = rows.groupBy("symbol", "price_date").agg(
        F.max_by("price_usd", "price_timestamp").alias("close_usd"),
        F.sqrt(F.sum(F.col("_r") * F.col("_r"))).alias("realized_volatility"),
        F.count("_r").alias("n_returns"))
    by_day = Window.partitionBy("symbol").orderBy("price_date")
    prev_close = F.lag("close_usd").over(by_day)
    out = (daily.withColumn("prev_close_usd", prev_close)
           .withColumn("daily_return", F.try_divide(F.col("close_usd"), F.nullif(F.col("prev_close_usd"), F.lit(0.0)))
                       - F.lit(1.0)))
    return out.select(*PAIR_RETURNS)


def market_beta(prices: DataFrame) -> DataFrame:
    """How strongly each pair moves with the market, from hourly returns of the staged ``prices``.

    A return needs a price above 0 in an hour and exactly one hour before, so
    none spans a gap. The market's return is the mean over the pairs that have
    one in that hour. ``beta`` and ``correlation`` are NULL where a side does not
    vary. The hourly means are one row per hour, so the second grouping is the only other shuffle.
    """
    by_hour = Window.partitionBy("symbol").orderBy("price_timestamp")
    price = F.col("price_usd")
    adjacent = F.lag("price_timestamp").over(by_hour) + F.expr("INTERVAL 1 HOUR") == F.col("price_timestamp")
    returns = (prices.where(price > 0).withColumn("r", F.when(adjacent, price / F.lag(price).over(by_hour) - 1))
               .where("r IS NOT NULL").select("symbol", "price_timestamp", "r"))
    market = returns.groupBy("price_timestamp").agg(F.avg("r").alias("m"))
    # Sides that do not vary show in their extremes; a variance may be a rounding error away from 0.
    pair_varies, market_varies = F.max("r") > F.min("r"), F.max("m") > F.min("m")
    return returns.join(market, "price_timestamp").groupBy("symbol").agg(
        F.count("*").alias("n_hours"), F.stddev_samp("r").alias("volatility"),
        F.when(market_varies, F.try_divide(F.covar_pop("r", "m"), F.var_pop("m"))).alias("beta"),
        F.when(pair_varies & market_varies, F.corr("r", "m")).alias("correlation"))


def ngn_return_sources(hourly: DataFrame) -> DataFrame:
    """Per pair and month, what a holder in NGN gained, split into the coin's growth and the exchange rate's.

    A month runs from the pair's last valued hour before it (its first hour of
    all, in its first month) to its last valued hour, so growths multiply over
    months. Hours without a usable price or rate do not count. Only one row per
    pair and month is ordered.
    """
    usable = [(F.col(name) > 0) & (F.col(name) < float("inf")) for name in ("price_usd", "usd_ngn_rate")]
    value = F.struct("price_timestamp", "price_usd", "usd_ngn_rate", "price_ngn")
    months = (hourly.where(usable[0] & usable[1])
              .groupBy("symbol", F.to_date(F.date_format("price_timestamp", "yyyy-MM-01")).alias("month"))
              .agg(F.min_by(value, "price_timestamp").alias("first"), F.max_by(value, "price_timestamp").alias("end")))
    before = F.lag("end").over(Window.partitionBy("symbol").orderBy("month"))
    growth = {name: F.col(f"end.{column}") / F.col(f"start.{column}") for name, column in
              (("usd_growth", "price_usd"), ("fx_growth", "usd_ngn_rate"), ("ngn_growth", "price_ngn"))}
    return months.withColumn("start", F.coalesce(before, "first")).select(
        "symbol", "month", F.col("start.price_timestamp").alias("start_timestamp"),
        F.col("end.price_timestamp").alias("end_timestamp"), *[column.alias(name) for name, column in growth.items()])
