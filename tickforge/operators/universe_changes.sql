WITH due AS (
    SELECT (max(updated_at) IS NULL OR max(updated_at) <= TIMESTAMP '2026-04-02 00:00:00' - INTERVAL 23 HOUR) AS is_due
    FROM target_coins
), tradable AS (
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
           upper(json_extract_string(arr[i], '$.symbol')) || 'USDT' AS binance_symbol,
           TRY_CAST(json_extract_string(arr[i], '$.market_cap_rank') AS INTEGER) AS rank
    FROM listing, range(1, len(arr) + 1) t(i)
    WHERE i <= 25
), chosen AS (
    SELECT binance_symbol, rank FROM (
        SELECT * FROM coins WHERE binance_symbol IN (SELECT pair FROM tradable)
        QUALIFY row_number() OVER (PARTITION BY binance_symbol ORDER BY position) = 1
        ORDER BY position LIMIT 10)
    WHERE (SELECT is_due FROM due)
), stored AS (
    SELECT DISTINCT binance_symbol, rank FROM target_coins
)
SELECT coalesce(s.binance_symbol, c.binance_symbol) AS binance_symbol,
       CASE WHEN s.binance_symbol IS NULL THEN 'added'
            WHEN c.binance_symbol IS NULL THEN 'kept' ELSE 'replaced' END AS change,
       s.rank AS old_rank, c.rank AS new_rank
FROM stored s FULL OUTER JOIN chosen c ON s.binance_symbol = c.binance_symbol
