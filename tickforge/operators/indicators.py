"""Per-pair signal columns: price change, moving average, volatility, RSI, trend.

Frames count rows, not hours: missing hours stretch a frame, and partial
frames at the start of a pair still give values. No sum spans more than a
frame's length, so values do not depend on how long a pair's history is. The trend
compares ``price * n`` with the frame's sum in decimals, which keeps a flat
series from flipping on rounding noise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickforge import settings
from tickforge.functions import exact_price, safe_divide

# Sums of up to 1,000 exact prices.
FRAME_SUM = "decimal(37,22)"


def hourly_volatility(high: Column, low: Column, open_: Column) -> Column:
    """(high - low) / open as a fraction; NULL when open is 0 or any input is NULL."""
    return safe_divide(high - low, open_)


def rsi_from_sums(gain_sum: Column, loss_sum: Column) -> Column:
    """RSI from simple gain and loss sums over one frame (the counts cancel).

    100 when the frame has no loss, else 100 - 100 / (1 + gain / loss).
    """
    ratio = gain_sum / F.nullif(loss_sum, F.lit(0.0))
    return F.when(loss_sum == 0, F.lit(100.0)).otherwise(F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + ratio))


def trend_signal(price: Column, price_sum: Column, count: Column, mean: Column) -> Column:
    """'Bullish' when the price is strictly above the frame mean, else 'Bearish'.

    Compared exactly as ``price * count > price_sum`` in decimals, or with the
    ``mean`` where a price has no decimal form; ties and NULLs are Bearish.
    """
    above = F.coalesce(exact_price(price) * count.cast("decimal(3,0)") > price_sum, price > mean)
    return F.when(above, F.lit("Bullish")).otherwise(F.lit("Bearish"))


def add_frame_sums(rows: DataFrame, sums: dict[str, Column], symbol: str, ts: str, size: int) -> DataFrame:
    """Add sums over each row and the ``size - 1`` before it, at a cost that does not grow with ``size``.

    Each pair is cut into blocks of ``size`` rows. A frame is the head of one
    block and what follows the same place in the block before, so every row
    takes part in two running sums instead of ``size`` frames. Nothing is
    subtracted and no sum spans more than a block: values do not depend on a
    pair's price level or the length of its history. All windows keep the partitioning by pair.
    """
    by_time = Window.partitionBy(symbol).orderBy(ts)
    block = Window.partitionBy(symbol, "_block")
    later = block.orderBy(F.col(ts).desc()).rowsBetween(Window.unboundedPreceding, -1)
    head = block.orderBy(ts).rowsBetween(Window.unboundedPreceding, 0)
    across = Window.partitionBy(symbol).orderBy("_block", ts)
    rows = rows.withColumn("_block", F.floor((F.row_number().over(by_time) - 1) / size))
    rows = rows.withColumns({f"_later{i}": F.sum(value).over(later) for i, value in enumerate(sums.values())})
    rows = rows.withColumns({f"_head{i}": F.sum(value).over(head) for i, value in enumerate(sums.values())})
    rows = rows.withColumns({f"_before{i}": F.lag(f"_later{i}", size).over(across) for i in range(len(sums))})
    totals = {}
    for i, name in enumerate(sums):
        parts = [F.col(f"_head{i}"), F.col(f"_before{i}")]
        if dict(rows.dtypes)[f"_head{i}"].startswith("decimal"):
            # One digit less before the point leaves room for the sum of two.
            parts = [part.cast(FRAME_SUM) for part in parts]
        totals[name] = F.coalesce(parts[0] + parts[1], *parts)
    return rows.withColumns(totals).drop("_block", *[f"_{part}{i}" for part in ("later", "head", "before") for i in range(len(sums))])


def add_signals(prices: DataFrame, symbol: str = "symbol", ts: str = "price_timestamp",
                price: str = "price_usd", high: str = "high_price", low: str = "low_price",
                open_: str = "open_price", ma_rows: int = settings.MOVING_AVERAGE_ROWS,
                rsi_rows: int = settings.RSI_ROWS) -> DataFrame:
    """Add ``moving_avg_7d_usd``, ``hourly_volatility_pct``, ``rsi_14h`` and
    ``trend_signal`` to hourly prices with one row per (symbol, ts).

    All windows share one partitioning (symbol): one shuffle for all of them.
    """
    w = Window.partitionBy(symbol).orderBy(ts)
    strength = w.rowsBetween(1 - rsi_rows, 0)
    p = F.col(price)
    change = F.coalesce((exact_price(p) - F.lag(exact_price(p)).over(w)).cast("double"), p - F.lag(p).over(w))
    df = (prices.withColumn("_change", change)
          .withColumn("_gain", F.sum(F.when(F.col("_change") > 0, F.col("_change")).otherwise(0.0)).over(strength))
          .withColumn("_loss", F.sum(F.when(F.col("_change") < 0, -F.col("_change")).otherwise(0.0)).over(strength)))
    df = add_frame_sums(df, {"_exact_sum": exact_price(p), "_rounded_sum": p, "_count": p.isNotNull().cast("int"),
                             "_exact_count": exact_price(p).isNotNull().cast("int")}, symbol, ts, ma_rows)
    # The exact sum counts only if each price of the frame has a decimal form.
    exact_sum = F.when(F.col("_exact_count") == F.col("_count"), F.col("_exact_sum"))
    mean = F.coalesce(exact_sum.cast("double"), F.col("_rounded_sum")) / F.nullif("_count", F.lit(0))
    return (df.withColumn("_exact_sum", exact_sum).withColumn("moving_avg_7d_usd", mean)
            .withColumn("hourly_volatility_pct", hourly_volatility(F.col(high), F.col(low), F.col(open_)))
            .withColumn("rsi_14h", rsi_from_sums(F.col("_gain"), F.col("_loss")))
            .withColumn("trend_signal", trend_signal(p, F.col("_exact_sum"), F.col("_count"), F.col("moving_avg_7d_usd")))
            .drop("_change", "_gain", "_loss", "_exact_sum", "_rounded_sum", "_count", "_exact_count"))


def fx_rate_change(fx: DataFrame) -> DataFrame:
    """Add ``rate_change``: the rate minus the previous stored day's rate.

    Across gaps, not per calendar day; NULL on the earliest date. The FX table
    holds one row per day, so a single ordered window is small.
    """
    w = Window.orderBy("fx_date")
    return fx.withColumn("rate_change", F.col("usd_ngn_rate") - F.lag("usd_ngn_rate", 1).over(w))
