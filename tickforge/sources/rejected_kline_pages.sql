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
SELECT page_id, symbol, fetched_at, http_status,
       CASE WHEN http_status <> 200 THEN 'http_error' ELSE 'unparseable' END AS reason
FROM checked
WHERE http_status <> 200 OR NOT valid
