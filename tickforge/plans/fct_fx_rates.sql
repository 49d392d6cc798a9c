WITH fx AS (
    SELECT date AS fx_date, rate AS usd_ngn_rate
    FROM raw_fx_rates
    QUALIFY row_number() OVER (PARTITION BY date ORDER BY loaded_at DESC, rate DESC) = 1
)
SELECT fx_date, usd_ngn_rate, usd_ngn_rate - lag(usd_ngn_rate) OVER (ORDER BY fx_date) AS rate_change
FROM fx
