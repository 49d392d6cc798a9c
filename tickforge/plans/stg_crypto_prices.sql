-- One row per (symbol, open_time): greatest close_time, then greatest close, high, low, open, volume.
SELECT symbol, open_time AS price_timestamp, open AS open_price, high AS high_price,
       low AS low_price, close AS price_usd, volume AS volume_crypto, close_time
FROM raw_klines
QUALIFY row_number() OVER (
    PARTITION BY symbol, open_time
    ORDER BY close_time DESC NULLS LAST, close DESC NULLS LAST, high DESC NULLS LAST,
             low DESC NULLS LAST, open DESC NULLS LAST, volume DESC NULLS LAST) = 1
