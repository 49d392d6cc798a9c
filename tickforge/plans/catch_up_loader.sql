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
           json_extract_string(arr[i], '$.id') AS coin_id,
           json_extract_string(arr[i], '$.name') AS name,
           upper(json_extract_string(arr[i], '$.symbol')) AS symbol,
           upper(json_extract_string(arr[i], '$.symbol')) || 'USDT' AS binance_symbol,
           TRY_CAST(json_extract_string(arr[i], '$.market_cap_rank') AS INTEGER) AS rank,
           json_extract_string(arr[i], '$.image') AS image_url
    FROM listing, range(1, len(arr) + 1) t(i)
    WHERE i <= 25
), chosen AS (
    SELECT coin_id, name, symbol, binance_symbol, rank, image_url,
           TIMESTAMP '2026-04-02 00:00:00' AS updated_at
    FROM (SELECT * FROM coins WHERE binance_symbol IN (SELECT pair FROM tradable)
          QUALIFY row_number() OVER (PARTITION BY binance_symbol ORDER BY position) = 1
          ORDER BY position LIMIT 10)
    WHERE (SELECT is_due FROM due)
), tracked AS (
    SELECT binance_symbol AS symbol FROM target_coins UNION SELECT binance_symbol FROM chosen
), cursors AS (
    SELECT t.symbol, coalesce(epoch_ms(max(k.open_time)) + 1, 1735689600000) AS start_ms
    FROM tracked t LEFT JOIN raw_klines k ON k.symbol = t.symbol
    GROUP BY t.symbol
), pages AS (
    SELECT page_id, symbol, fetched_at, http_status,
           CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY'
                THEN CAST(CAST(body AS JSON) AS JSON[]) END AS arr
    FROM (SELECT * FROM kline_pages UNION ALL SELECT * FROM backfill_pages)
), checked AS (
    SELECT *,
        arr IS NOT NULL AND coalesce(list_bool_and(list_transform(arr, lambda c:
            coalesce(json_type(c) = 'ARRAY' AND json_array_length(c) >= 7
              AND regexp_full_match(json_extract_string(c, '$[0]'), '-?[0-9]+')
              AND regexp_full_match(json_extract_string(c, '$[6]'), '-?[0-9]+')
              AND regexp_full_match(trim(json_extract_string(c, '$[1]')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              AND regexp_full_match(trim(json_extract_string(c, '$[2]')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              AND regexp_full_match(trim(json_extract_string(c, '$[3]')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              AND regexp_full_match(trim(json_extract_string(c, '$[4]')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              AND regexp_full_match(trim(json_extract_string(c, '$[5]')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'),
              false))), true) AS valid
    FROM pages
), candles AS (
    SELECT page_id, symbol, fetched_at,
           CAST(json_extract_string(arr[i], '$[0]') AS BIGINT) AS open_ms,
           CAST(trim(json_extract_string(arr[i], '$[1]')) AS DOUBLE) AS open,
           CAST(trim(json_extract_string(arr[i], '$[2]')) AS DOUBLE) AS high,
           CAST(trim(json_extract_string(arr[i], '$[3]')) AS DOUBLE) AS low,
           CAST(trim(json_extract_string(arr[i], '$[4]')) AS DOUBLE) AS close,
           CAST(trim(json_extract_string(arr[i], '$[5]')) AS DOUBLE) AS volume,
           CAST(json_extract_string(arr[i], '$[6]') AS BIGINT) AS close_ms
    FROM checked, range(1, len(arr) + 1) t(i)
    WHERE http_status = 200 AND valid
), candidates AS (
    SELECT c.symbol, epoch_ms(c.open_ms) AS open_time, c.open, c.high, c.low, c.close, c.volume,
           epoch_ms(c.close_ms) AS close_time
    FROM candles c JOIN cursors k ON c.symbol = k.symbol
    WHERE c.open_ms >= k.start_ms
    QUALIFY row_number() OVER (PARTITION BY c.symbol, c.open_ms ORDER BY c.fetched_at DESC, c.page_id DESC) = 1
), ranked AS (
    SELECT symbol, open_time, (row_number() OVER (PARTITION BY symbol ORDER BY open_time) - 1) // 1000 + 1 AS run
    FROM candidates
), runs AS (
    SELECT run, symbol, count(*) AS n_rows, min(open_time) AS first_open_time, max(open_time) AS last_open_time
    FROM ranked GROUP BY ALL
)
SELECT CAST(run AS INTEGER) AS run, symbol,
       coalesce(lag(epoch_ms(last_open_time) + 1) OVER (PARTITION BY symbol ORDER BY run), start_ms) AS start_ms,
       n_rows, first_open_time, last_open_time
FROM runs JOIN cursors USING (symbol)
