WITH tradable AS (
    SELECT DISTINCT json_extract_string(e, '$.symbol') AS pair
    FROM (SELECT body FROM market_responses WHERE kind = 'exchange_info' AND http_status = 200
          QUALIFY row_number() OVER (ORDER BY fetched_at DESC, response_id DESC) = 1) r,
         unnest(CASE WHEN json_valid(r.body) AND json_type(r.body, '$.symbols') = 'ARRAY'
                     THEN CAST(json_extract(r.body, '$.symbols') AS JSON[]) END) t(e)
    WHERE json_extract_string(e, '$.status') = 'TRADING' AND json_extract_string(e, '$.quoteAsset') = 'USDT'
), listing AS (
    SELECT CAST(CAST(body AS JSON) AS JSON[]) AS arr FROM market_responses
    WHERE kind = 'market_listing' AND http_status = 200
    QUALIFY row_number() OVER (ORDER BY fetched_at DESC, response_id DESC) = 1
), coins AS (
    SELECT CAST(i - 1 AS INTEGER) AS position,
           json_extract_string(arr[i], '$.id') AS coin_id,
           json_extract_string(arr[i], '$.name') AS name,
           upper(json_extract_string(arr[i], '$.symbol')) AS symbol,
           upper(json_extract_string(arr[i], '$.symbol')) || 'USDT' AS binance_symbol,
           TRY_CAST(json_extract_string(arr[i], '$.market_cap_rank') AS INTEGER) AS rank,
           json_extract_string(arr[i], '$.image') AS image_url
    FROM listing, range(1, len(arr) + 1) t(i)
    WHERE i <= 25
), first_of_pair AS (
    SELECT * FROM coins WHERE binance_symbol IN (SELECT pair FROM tradable)
    QUALIFY row_number() OVER (PARTITION BY binance_symbol ORDER BY position) = 1
)
SELECT * FROM first_of_pair ORDER BY position LIMIT 10
