WITH stored AS (SELECT DISTINCT date FROM raw_fx_rates),
spot AS (
    SELECT response_id, fetched_at, request_date AS date,
           trim(json_extract_string(CASE WHEN json_valid(body) THEN body END,
                '$."Realtime Currency Exchange Rate"."5. Exchange Rate"')) AS txt
    FROM fx_responses
    WHERE kind = 'spot' AND http_status = 200 AND request_date = DATE '2026-04-01'
), arc AS (
    SELECT response_id, fetched_at, request_date AS date,
           TRY_CAST(trim(json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.usd.ngn')) AS DOUBLE) AS rate
    FROM fx_responses
    WHERE kind = 'archive' AND http_status = 200
      AND request_date >= DATE '2025-01-01' AND request_date < DATE '2026-04-01'
), candidates AS (
    SELECT response_id, fetched_at, date, CAST(txt AS DOUBLE) AS rate FROM spot
    WHERE regexp_full_match(txt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
    UNION ALL
    SELECT response_id, fetched_at, date, rate FROM arc WHERE rate IS NOT NULL AND rate <> 0
)
SELECT date, 'USD' AS base_currency, 'NGN' AS target_currency, rate
FROM candidates
WHERE date NOT IN (SELECT date FROM stored)
QUALIFY row_number() OVER (PARTITION BY date ORDER BY fetched_at DESC, response_id DESC) = 1
