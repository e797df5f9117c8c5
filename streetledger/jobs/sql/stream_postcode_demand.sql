SELECT make_timestamp(epoch_us(requested_at))::DATE AS request_date, postcode_key,
       count(*) AS requests, count(*) FILTER (request_type = 'hotspots') AS hotspot_requests,
       max(coalesce(radius_m, 500)) AS max_radius_m
FROM (SELECT DISTINCT *, ${parts/postcode_key} AS postcode_key FROM search_requests)
WHERE postcode_key <> ''
GROUP BY ALL
