WITH years AS (
    SELECT postcode_district, street_name, latitude, longitude, ${parts/two_years},
           crimes_current - crimes_prior AS increase
    FROM (${parts/located_crimes})
    WHERE street_name IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
SELECT postcode_district,
       (row_number() OVER (
           PARTITION BY postcode_district ORDER BY increase DESC, street_name, latitude, longitude
       ))::INT AS hotspot_rank,
       * EXCLUDE (postcode_district)
FROM years
WHERE increase > 0
QUALIFY hotspot_rank <= 20
