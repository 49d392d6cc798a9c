WITH keys AS (SELECT DISTINCT symbol, open_time FROM raw_klines)
SELECT CAST(open_time AS DATE) AS price_date, count(*) AS n_candles, count(DISTINCT symbol) AS n_pairs
FROM keys
WHERE CAST(open_time AS DATE) NOT IN (SELECT date FROM raw_fx_rates)
GROUP BY CAST(open_time AS DATE)
