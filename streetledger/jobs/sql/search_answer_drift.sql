WITH asked AS (
    SELECT request_id, requested_at, postcode_key, radius_metres, since
    FROM (${parts/searches})
    WHERE request_type = 'summary'
), known AS (
    SELECT ${parts/postcode_key} AS postcode_key, latitude, longitude,
           coalesce(${parts/located}, false) AS usable
    FROM postcodes
    WHERE postcode_key <> ''
    QUALIFY row_number() OVER (PARTITION BY postcode_key ORDER BY postcode) = 1
), history AS (
    FROM known UNION ALL BY NAME FROM (${parts/lookups}) WHERE usable OR http_status = 404
), centres AS MATERIALIZED (
    SELECT asked.*, is_now, latitude, longitude
    FROM asked JOIN history USING (postcode_key), (VALUES (false), (true)) states(is_now)
    WHERE is_now OR fetched_at IS NULL OR fetched_at <= requested_at
    QUALIFY usable AND row_number() OVER (
        PARTITION BY request_id, is_now ORDER BY fetched_at DESC NULLS LAST, lookup_id DESC
    ) = 1
), counts AS (
    SELECT request_id, is_now, count(*) AS ever, count(*) FILTER (scraped_at <= requested_at) AS seen
    FROM (
        SELECT request_id, is_now, requested_at, since, c.latitude, c.longitude
        FROM centres p
        JOIN (SELECT DISTINCT latitude, longitude FROM (${parts/located_crimes})) c
          ON c.latitude BETWEEN p.latitude - radius_metres / 1e5 AND p.latitude + radius_metres / 1e5
        WHERE ${parts/distance} <= radius_metres
    ) JOIN crimes USING (latitude, longitude)
    WHERE crime_date >= since
    GROUP BY ALL
), states AS (
    SELECT request_id, is_now, latitude, longitude,
           coalesce(ever, 0) AS ever, coalesce(seen, 0) AS seen
    FROM centres LEFT JOIN counts USING (request_id, is_now)
)
SELECT request_id, p.seen AS total_then, c.ever AS total_now, c.ever - c.seen AS late_crimes,
       CASE WHEN p.is_now <> c.is_now THEN ${parts/distance} END AS moved_m
FROM asked
LEFT JOIN (FROM states WHERE NOT is_now) p USING (request_id)
LEFT JOIN (FROM states WHERE is_now) c USING (request_id)
