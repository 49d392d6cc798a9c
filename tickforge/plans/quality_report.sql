WITH prices AS (
    SELECT symbol, open_time AS price_timestamp, close AS price_usd
    FROM raw_klines
    QUALIFY row_number() OVER (
        PARTITION BY symbol, open_time
        ORDER BY close_time DESC NULLS LAST, close DESC NULLS LAST, high DESC NULLS LAST,
                 low DESC NULLS LAST, open DESC NULLS LAST, volume DESC NULLS LAST) = 1
), fx AS (
    SELECT date AS fx_date FROM raw_fx_rates
    QUALIFY row_number() OVER (PARTITION BY date ORDER BY loaded_at DESC, rate DESC) = 1
), coins AS (
    SELECT binance_symbol AS symbol FROM target_coins
), checks AS (
    SELECT 'stg_crypto_prices' AS model, 'symbol' AS column_name, 'not_null' AS check_name,
           count(*) FILTER (WHERE symbol IS NULL) AS n_failures FROM prices
    UNION ALL SELECT 'stg_crypto_prices', 'price_timestamp', 'not_null', count(*) FILTER (WHERE price_timestamp IS NULL) FROM prices
    UNION ALL SELECT 'stg_crypto_prices', 'price_usd', 'not_null', count(*) FILTER (WHERE price_usd IS NULL) FROM prices
    UNION ALL SELECT 'stg_fx_rates', 'fx_date', 'not_null', count(*) FILTER (WHERE fx_date IS NULL) FROM fx
    UNION ALL SELECT 'stg_fx_rates', 'fx_date', 'unique', count(*) FROM (SELECT fx_date FROM fx WHERE fx_date IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'stg_coins', 'symbol', 'not_null', count(*) FILTER (WHERE symbol IS NULL) FROM coins
    UNION ALL SELECT 'stg_coins', 'symbol', 'unique', count(*) FROM (SELECT symbol FROM coins WHERE symbol IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'fct_fx_rates', 'fx_date', 'not_null', count(*) FILTER (WHERE fx_date IS NULL) FROM fx
    UNION ALL SELECT 'fct_fx_rates', 'fx_date', 'unique', count(*) FROM (SELECT fx_date FROM fx WHERE fx_date IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'dim_coins', 'symbol', 'not_null', count(*) FILTER (WHERE symbol IS NULL) FROM coins
    UNION ALL SELECT 'dim_coins', 'symbol', 'unique', count(*) FROM (SELECT symbol FROM coins WHERE symbol IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'fct_price_history', 'price_timestamp', 'not_null', count(*) FILTER (WHERE price_timestamp IS NULL) FROM prices
    UNION ALL SELECT 'fct_price_history', 'symbol, price_timestamp', 'unique', count(*) FROM (
        SELECT symbol, price_timestamp FROM prices WHERE symbol IS NOT NULL AND price_timestamp IS NOT NULL
        GROUP BY 1, 2 HAVING count(*) > 1)
)
SELECT model, column_name, check_name, n_failures, n_failures = 0 AS passed FROM checks
