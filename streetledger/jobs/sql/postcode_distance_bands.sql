SELECT postcode,
       count(*) FILTER (distance_m <= 250) AS within_250m,
       count(*) FILTER (distance_m <= 500) AS within_500m,
       count(*) FILTER (distance_m <= 1000) AS within_1000m,
       count(distance_m) AS within_mile
FROM (${parts/located_postcodes})
LEFT JOIN (
    SELECT postcode, distance_m
    FROM (${parts/mile_pairs}) JOIN crimes USING (latitude, longitude)
    WHERE crime_date >= DATE '2023-06-15'
) USING (postcode)
GROUP BY postcode
