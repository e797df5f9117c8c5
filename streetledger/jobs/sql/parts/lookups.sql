SELECT *, coalesce(${parts/located}, false) AS usable
FROM (
    SELECT ${parts/postcode_key} AS postcode_key, fetched_at, lookup_id, http_status,
           CASE WHEN http_status = 200 AND json_valid(body) THEN body::JSON END AS reply,
           TRY_CAST((reply -> '$.result.latitude')::VARCHAR AS DOUBLE) AS latitude,
           TRY_CAST((reply -> '$.result.longitude')::VARCHAR AS DOUBLE) AS longitude
    FROM postcode_lookups
)
WHERE postcode_key <> ''
