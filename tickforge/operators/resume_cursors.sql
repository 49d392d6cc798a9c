WITH tracked AS (SELECT DISTINCT binance_symbol AS symbol FROM target_coins),
last AS (SELECT symbol, max(open_time) AS last_open FROM raw_klines GROUP BY symbol)
SELECT t.symbol, coalesce(epoch_ms(l.last_open) + 1, 1735689600000) AS start_ms,
       l.last_open IS NOT NULL AS has_candles
FROM tracked t LEFT JOIN last l ON t.symbol = l.symbol
