WITH prices AS (
    SELECT symbol, open_time AS t, close AS usd FROM raw_klines
    QUALIFY row_number() OVER (
        PARTITION BY symbol, open_time
        ORDER BY close_time DESC NULLS LAST, close DESC NULLS LAST, high DESC NULLS LAST,
                 low DESC NULLS LAST, open DESC NULLS LAST, volume DESC NULLS LAST) = 1
), rates AS (
    SELECT date, rate FROM raw_fx_rates
    QUALIFY row_number() OVER (PARTITION BY date ORDER BY loaded_at DESC NULLS LAST, rate DESC NULLS LAST) = 1
), valued AS (
    SELECT symbol, t, usd, rate, CAST(date_trunc('month', t) AS DATE) AS month
    FROM prices JOIN rates ON CAST(t AS DATE) = date
    WHERE usd > 0 AND rate > 0 AND isfinite(usd) AND isfinite(rate)
), ends AS (
    SELECT * FROM valued QUALIFY row_number() OVER (PARTITION BY symbol, month ORDER BY t DESC) = 1
), firsts AS (
    SELECT * FROM valued QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY t) = 1
), spans AS (
    SELECT e.*, lag(e.t) OVER w AS t0, lag(e.usd) OVER w AS usd0, lag(e.rate) OVER w AS rate0
    FROM ends e WINDOW w AS (PARTITION BY e.symbol ORDER BY e.month)
)
SELECT s.symbol, s.month, coalesce(t0, f.t) AS start_timestamp, s.t AS end_timestamp,
       s.usd / coalesce(usd0, f.usd) AS usd_growth, s.rate / coalesce(rate0, f.rate) AS fx_growth,
       (s.usd * s.rate) / (coalesce(usd0, f.usd) * coalesce(rate0, f.rate)) AS ngn_growth
FROM spans s JOIN firsts f ON f.symbol = s.symbol
