WITH tracked AS (SELECT DISTINCT binance_symbol AS symbol FROM target_coins),
cursors AS (
    SELECT t.symbol, coalesce(epoch_ms(max(k.open_time)) + 1, 1735689600000) AS start_ms
    FROM tracked t LEFT JOIN raw_klines k ON k.symbol = t.symbol
    GROUP BY t.symbol
), pages AS (
    SELECT page_id, symbol, fetched_at, http_status,
           CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY'
                THEN CAST(CAST(body AS JSON) AS JSON[]) END AS arr
    FROM kline_pages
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
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY open_time) AS rnk FROM candidates
)
SELECT symbol, count(*) AS n_pending, least(count(*), 1000) AS n_loaded,
       count(*) - least(count(*), 1000) AS n_left,
       min(open_time) FILTER (WHERE rnk = 1001) AS next_open_time
FROM ranked GROUP BY symbol
