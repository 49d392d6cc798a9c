WITH keys AS (SELECT DISTINCT symbol, open_time FROM raw_klines)
SELECT 'dim_coins' AS mart, count(*) AS n_rows FROM target_coins
UNION ALL SELECT 'fct_fx_rates', count(DISTINCT date) FROM raw_fx_rates
UNION ALL SELECT 'fct_price_history', count(*) FROM keys
UNION ALL SELECT 'fct_crypto_signals', count(*) FROM keys
