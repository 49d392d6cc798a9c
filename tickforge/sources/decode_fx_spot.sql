WITH spot AS (
    SELECT response_id, request_date,
           trim(json_extract_string(body, '$."Realtime Currency Exchange Rate"."5. Exchange Rate"')) AS txt
    FROM fx_responses
    WHERE kind = 'spot' AND http_status = 200 AND json_valid(body)
      AND json_type(body, '$."Realtime Currency Exchange Rate"') = 'OBJECT'
)
SELECT response_id, request_date AS date, 'USD' AS base_currency, 'NGN' AS target_currency,
       CAST(txt AS DOUBLE) AS rate
FROM spot
WHERE regexp_full_match(txt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
