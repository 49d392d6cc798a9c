"""Scalar Column functions used across the operators.

Times are zone-less UTC (``timestamp_ntz``). The conversions here avoid the
session time zone: ``timestampdiff``, ``date_trunc`` and ``unix_millis`` either
reject zone-less input or shift by an hour inside a daylight-saving gap, so
epoch conversions go through an interval cast and ``timestampadd`` instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# Text forms accepted as numbers: an optional sign and digits, with an
# optional fraction ("12", "-0.5", "3.", ".25"). Exponents, thousands
# separators and repeated points are rejected.
PLAIN_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Integer text: an optional minus sign and digits.
INTEGER_PATTERN = r"^-?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pair_symbol(ticker: Column | str, quote: str = "USDT") -> Column:
    """The exchange pair of a coin ticker: upper-cased ticker plus the quote asset."""
    return F.concat(F.upper(_col(ticker)), F.lit(quote))


def composite_key(symbol: Column | str, ts: Column | str) -> Column:
    """``symbol-timestamp`` text key; NULL when either part is NULL."""
    return F.concat(_col(symbol), F.lit("-"), _col(ts).cast("string"))


def epoch_ms_to_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds to a zone-less UTC timestamp."""
    return F.timestamp_add("MILLISECOND", _col(ms), F.expr(_EPOCH_NTZ))


def timestamp_to_epoch_ms(ts: Column | str) -> Column:
    """Zone-less UTC timestamp to epoch milliseconds, independent of the session zone."""
    interval = _col(ts) - F.expr(_EPOCH_NTZ)
    return (interval.cast("decimal(20,6)") * F.lit(1000)).cast("bigint")


def hour_floor(ts: Column | str) -> Column:
    """The opening hour of a zone-less timestamp.

    A one-hour tumbling window's start: Spark computes it with long
    arithmetic on the zone-less value, so it is exact inside a session zone's
    daylight-saving gap, unlike ``date_trunc``.
    """
    return F.window(_col(ts), "1 hour").start


def calendar_day(ts: Column | str) -> Column:
    """The UTC calendar day of a zone-less timestamp."""
    return F.to_date(_col(ts))


def iso_date(d: Column | str) -> Column:
    """A date as ``YYYY-MM-DD`` text."""
    return F.date_format(_col(d), "yyyy-MM-dd")


def timestamp_literal(value: dt.datetime) -> Column:
    """A zone-less timestamp literal holding exactly ``value``'s wall-clock time.

    Built from text: a Python datetime literal would pass through the session
    time zone and shift the wall clock when that zone is not UTC.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def age(now: dt.datetime, ts: Column | str) -> Column:
    """Time from ``ts`` to ``now`` as a day-time interval."""
    return timestamp_literal(now) - _col(ts)


def date_spine(spark: SparkSession, start: dt.date, end: dt.date, name: str = "date") -> DataFrame:
    """One row per day in ``[start, end)``; empty when ``end <= start``."""
    days = max((end - start).days, 0)
    return spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias(name))


def is_plain_decimal(text: Column | str) -> Column:
    """True when the text is a plain decimal number, false otherwise (NULL is false)."""
    return F.coalesce(_col(text).rlike(PLAIN_DECIMAL_PATTERN), F.lit(False))


def is_integer_text(text: Column | str) -> Column:
    """True when the text is an integer, false otherwise (NULL is false)."""
    return F.coalesce(_col(text).rlike(INTEGER_PATTERN), F.lit(False))


def parse_number(text: Column | str) -> Column:
    """A plain decimal text as double; NULL when the text is not a plain number."""
    c = _col(text)
    return F.when(is_plain_decimal(c), c.try_cast("double"))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Division that yields NULL for a zero or NULL denominator."""
    return F.try_divide(numerator, F.nullif(denominator, F.lit(0)))


def exact_price(price: Column | str) -> Column:
    """A price as a decimal of up to 12 digits before and 22 after the point.

    Sums and comparisons of these are exact. NULL for a price of 10^12 or more
    and for one that is not finite.
    """
    return _col(price).try_cast("decimal(34,22)")
