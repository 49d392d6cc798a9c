SELECT date, count(*) AS n_records, count(DISTINCT rate) AS n_rates
FROM raw_fx_rates GROUP BY date HAVING count(*) > 1
