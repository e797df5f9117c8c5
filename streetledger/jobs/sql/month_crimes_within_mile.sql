SELECT postcode, coalesce(sum(n), 0)::BIGINT AS incidents, count(n) AS points,
       min(distance_m) AS nearest_m
FROM (${parts/located_postcodes})
LEFT JOIN (
    SELECT postcode, latitude, longitude, distance_m, count(*) AS n
    FROM (${parts/mile_pairs}) JOIN crimes USING (latitude, longitude)
    WHERE crime_month = '2024-01'
    GROUP BY ALL
) USING (postcode)
GROUP BY postcode
