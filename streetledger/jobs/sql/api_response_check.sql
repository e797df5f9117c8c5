SELECT response_id,
       CASE WHEN http_status = 404 THEN 'no_data'
            WHEN http_status IS DISTINCT FROM 200 THEN 'failed'
            WHEN len(items) = 0
              OR regexp_full_match(coalesce(body, ''), '[\x00-\x20]*|[ \t\r\n]*null[ \t\r\n]*')
                THEN 'no_data'
            WHEN items IS NOT NULL THEN 'ok'
            ELSE 'malformed' END AS verdict,
       coalesce(len(items), 0) AS incidents,
       coalesce(len(list_filter(items, lambda e:
           regexp_full_match(coalesce(e ->> 'persistent_id', ''), '[\x00-\x20]*'))), 0)
           AS without_id,
       coalesce(len(list_filter(items, lambda e: (e ->> 'location') IS NULL)), 0)
           AS without_location
FROM (SELECT *, ${parts/objects} AS items FROM api_responses)
