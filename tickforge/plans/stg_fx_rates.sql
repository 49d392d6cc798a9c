-- One rate per day: greatest loaded_at, then greatest rate.
SELECT date AS fx_date, rate AS usd_ngn_rate, target_currency
FROM raw_fx_rates
QUALIFY row_number() OVER (PARTITION BY date ORDER BY loaded_at DESC NULLS LAST, rate DESC NULLS LAST) = 1
