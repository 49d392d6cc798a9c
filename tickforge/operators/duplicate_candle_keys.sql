WITH versions AS (
    SELECT symbol, open_time, open, high, low, close, volume, close_time, count(*) AS n
    FROM raw_klines GROUP BY ALL
)
SELECT symbol, open_time, sum(n)::BIGINT AS n_records, count(*) AS n_versions,
       count(DISTINCT close_time) AS n_close_times
FROM versions GROUP BY symbol, open_time HAVING sum(n) > 1
