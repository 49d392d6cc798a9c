SELECT symbol, max(open_time) AS max_open_time, count(*) AS n_rows FROM raw_klines GROUP BY symbol
