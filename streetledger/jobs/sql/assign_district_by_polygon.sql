WITH drawn AS (
    SELECT 'NI' AS postcode_district, latitude, longitude,
           arg_min(b.postcode_district, boundary_id) AS district
    FROM (${parts/points_in_boundaries}) b
    GROUP BY latitude, longitude
)
SELECT coalesce(district, crimes.postcode_district) AS postcode_district, crime_date,
       count(*) AS crime_count, count(district) AS assigned
FROM crimes LEFT JOIN drawn USING (postcode_district, latitude, longitude)
GROUP BY 1, 2
