SELECT symbol, open_time AS price_timestamp, close_time
FROM raw_klines
QUALIFY row_number() OVER (
    PARTITION BY symbol, open_time
    ORDER BY close_time DESC NULLS LAST, close DESC NULLS LAST, high DESC NULLS LAST,
             low DESC NULLS LAST, open DESC NULLS LAST, volume DESC NULLS LAST) = 1
    AND close IS NULL
