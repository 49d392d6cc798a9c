WITH arc AS (
    SELECT response_id, request_date,
           TRY_CAST(trim(json_extract_string(body, '$.usd.ngn')) AS DOUBLE) AS rate
    FROM fx_responses
    WHERE kind = 'archive' AND http_status = 200 AND json_valid(body)
      AND json_type(body, '$.usd') = 'OBJECT'
)
SELECT response_id, request_date AS date, 'USD' AS base_currency, 'NGN' AS target_currency, rate
FROM arc
WHERE rate IS NOT NULL AND rate <> 0
