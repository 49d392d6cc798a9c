WITH pages AS (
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
)
SELECT page_id, CAST(i - 1 AS INTEGER) AS position, symbol, fetched_at,
       epoch_ms(CAST(json_extract_string(arr[i], '$[0]') AS BIGINT)) AS open_time,
       CAST(trim(json_extract_string(arr[i], '$[1]')) AS DOUBLE) AS open,
       CAST(trim(json_extract_string(arr[i], '$[2]')) AS DOUBLE) AS high,
       CAST(trim(json_extract_string(arr[i], '$[3]')) AS DOUBLE) AS low,
       CAST(trim(json_extract_string(arr[i], '$[4]')) AS DOUBLE) AS close,
       CAST(trim(json_extract_string(arr[i], '$[5]')) AS DOUBLE) AS volume,
       epoch_ms(CAST(json_extract_string(arr[i], '$[6]') AS BIGINT)) AS close_time
FROM checked, range(1, len(arr) + 1) t(i)
WHERE http_status = 200 AND valid
