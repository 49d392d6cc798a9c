WITH hours AS (SELECT DISTINCT symbol, open_time FROM raw_klines),
pairs AS (
    SELECT symbol, lag(open_time) OVER (PARTITION BY symbol ORDER BY open_time) AS prev, open_time
    FROM hours
)
SELECT symbol, prev + INTERVAL 1 HOUR AS gap_start, open_time - INTERVAL 1 HOUR AS gap_end,
       CAST(floor((epoch_ms(open_time) - epoch_ms(prev) - 7200000) / 3600000) + 1 AS BIGINT) AS missing_hours
FROM pairs
WHERE prev IS NOT NULL AND epoch_ms(open_time) - epoch_ms(prev) > 3600000
