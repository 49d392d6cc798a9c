WITH prices AS (
    SELECT symbol, open_time, close FROM raw_klines
    QUALIFY row_number() OVER (
        PARTITION BY symbol, open_time
        ORDER BY close_time DESC, close DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
                 open DESC NULLS LAST, volume DESC NULLS LAST) = 1
), returns AS (
    SELECT now.symbol, now.open_time, now.close / earlier.close - 1 AS r
    FROM prices now JOIN prices earlier
      ON earlier.symbol = now.symbol AND earlier.open_time = now.open_time - INTERVAL 1 HOUR
    WHERE now.close > 0 AND earlier.close > 0
), market AS (
    SELECT open_time, avg(r) AS m FROM returns GROUP BY open_time
)
SELECT symbol, count(*) AS n_hours, stddev_samp(r) AS volatility,
       CASE WHEN max(m) > min(m) THEN covar_pop(r, m) / var_pop(m) END AS beta,
       CASE WHEN max(m) > min(m) AND max(r) > min(r) THEN corr(r, m) END AS correlation
FROM returns JOIN market USING (open_time) GROUP BY symbol
