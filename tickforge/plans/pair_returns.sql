WITH prices AS (
    SELECT symbol, open_time AS price_timestamp, close AS price_usd
    FROM raw_klines
    QUALIFY row_number() OVER (
        PARTITION BY symbol, open_time
        ORDER BY close_time DESC NULLS LAST, close DESC NULLS LAST, high DESC NULLS LAST,
                 low DESC NULLS LAST, open DESC NULLS LAST, volume DESC NULLS LAST) = 1
), returns AS (
    SELECT *, price_usd / nullif(lag(price_usd) OVER (PARTITION BY symbol ORDER BY price_timestamp), 0) - 1 AS r
    FROM prices
), daily AS (
    SELECT symbol, CAST(price_timestamp AS DATE) AS price_date,
           first(price_usd ORDER BY price_timestamp DESC) AS close_usd,
           sqrt(sum(r * r)) AS realized_volatility, count(r) AS n_returns
    FROM returns GROUP BY symbol, CAST(price_timestamp AS DATE)
)
SELECT symbol, price_date, close_usd,
       lag(close_usd) OVER (PARTITION BY symbol ORDER BY price_date) AS prev_close_usd,
       close_usd / nullif(lag(close_usd) OVER (PARTITION BY symbol ORDER BY price_date), 0) - 1 AS daily_return,
       realized_volatility, n_returns
FROM daily
