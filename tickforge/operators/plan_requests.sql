WITH RECURSIVE pairs AS (
    SELECT c.symbol, coalesce(min(k.open_time), TIMESTAMP '2025-01-01') AS first
    FROM (SELECT DISTINCT binance_symbol AS symbol FROM target_coins) c LEFT JOIN raw_klines k USING (symbol)
    GROUP BY c.symbol
), hours AS (
    SELECT symbol, unnest(generate_series(first, TIMESTAMP '2026-03-31 23:00', INTERVAL 1 HOUR)) AS h FROM pairs
), missing AS (
    SELECT symbol, epoch_ms(h) AS ms FROM hours
    WHERE NOT EXISTS (SELECT 1 FROM raw_klines k WHERE k.symbol = hours.symbol AND k.open_time = h
                      AND k.close_time >= h + INTERVAL 3599999 MILLISECOND)
), requests AS (
    SELECT symbol, min(ms) AS start_ms FROM missing GROUP BY symbol
    UNION ALL
    SELECT r.symbol, min(m.ms) FROM requests r JOIN missing m ON m.symbol = r.symbol AND m.ms >= r.start_ms + 3600000000
    GROUP BY r.symbol
), days AS (
    SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2026-04-01', INTERVAL 1 DAY)) AS DATE) AS d
)
SELECT 'candles' AS kind, r.symbol AS target, r.start_ms, count(*) AS n_missing
FROM requests r JOIN missing m ON m.symbol = r.symbol AND m.ms >= r.start_ms AND m.ms < r.start_ms + 3600000000
GROUP BY r.symbol, r.start_ms
UNION ALL
SELECT CASE WHEN d = DATE '2026-04-01' THEN 'fx_spot' ELSE 'fx_archive' END, strftime(d, '%Y-%m-%d'), epoch_ms(CAST(d AS TIMESTAMP)), 1
FROM days WHERE d NOT IN (SELECT date FROM raw_fx_rates WHERE date IS NOT NULL)
