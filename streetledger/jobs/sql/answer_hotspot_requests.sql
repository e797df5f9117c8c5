SELECT request_id,
       (row_number() OVER (
           PARTITION BY request_id ORDER BY count(*) DESC, street_name, latitude, longitude
       ))::INT AS hotspot_rank,
       street_name, latitude, longitude, count(*) AS total_crimes
FROM (${parts/searched_crimes})
WHERE request_type = 'hotspots' AND street_name IS NOT NULL
GROUP BY request_id, street_name, latitude, longitude
QUALIFY hotspot_rank <= 20
