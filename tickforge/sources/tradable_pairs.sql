WITH latest AS (
    SELECT body FROM market_responses
    WHERE kind = 'exchange_info' AND http_status = 200
    QUALIFY row_number() OVER (ORDER BY fetched_at DESC, response_id DESC) = 1
), items AS (
    SELECT CAST(json_extract(body, '$.symbols') AS JSON[]) AS arr FROM latest
    WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.symbols') = 'ARRAY'
)
SELECT DISTINCT json_extract_string(e, '$.symbol') AS symbol
FROM items, unnest(arr) t(e)
WHERE json_extract_string(e, '$.status') = 'TRADING'
  AND json_extract_string(e, '$.quoteAsset') = 'USDT'
  AND json_extract_string(e, '$.symbol') IS NOT NULL
