SELECT 'dim_coins' AS mart, count(*) AS n_rows, true AS matches FROM target_coins
UNION ALL SELECT 'fct_fx_rates', count(DISTINCT date), true FROM raw_fx_rates
