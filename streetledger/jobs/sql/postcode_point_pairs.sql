SELECT postcode, latitude, longitude, distance_m, count(*) AS total_crimes
FROM (${parts/mile_pairs}) JOIN crimes USING (latitude, longitude)
WHERE distance_m <= 500
GROUP BY ALL
