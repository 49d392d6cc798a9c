SELECT count(*) FILTER (WHERE date = DATE '2026-04-01') AS n_rows,
       count(*) FILTER (WHERE date = DATE '2026-04-01') > 0 AS is_present
FROM raw_fx_rates
