SELECT symbol, count(DISTINCT open_time) AS n_candles, min(open_time) AS first_open_time,
       max(open_time) AS last_open_time
FROM raw_klines
WHERE symbol NOT IN (SELECT binance_symbol FROM target_coins)
GROUP BY symbol
