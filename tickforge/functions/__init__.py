"""Scalar Column helpers; all are built-in Spark expressions (no UDFs)."""

from tickforge.functions.columns import (
    age,
    calendar_day,
    composite_key,
    date_spine,
    epoch_ms_to_timestamp,
    hour_floor,
    is_integer_text,
    is_plain_decimal,
    iso_date,
    pair_symbol,
    parse_number,
    exact_price,
    safe_divide,
    timestamp_literal,
    timestamp_to_epoch_ms,
)
