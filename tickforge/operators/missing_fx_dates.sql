SELECT CAST(d AS DATE) AS date
FROM generate_series(DATE '2025-01-01', DATE '2026-04-01' - INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
WHERE CAST(d AS DATE) NOT IN (SELECT date FROM raw_fx_rates)
