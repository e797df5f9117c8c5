SELECT latitude, longitude, total_crimes, postcode, distance_m
FROM (
    SELECT latitude, longitude, count(*) AS total_crimes FROM (${parts/located_crimes}) GROUP BY ALL
) LEFT JOIN (${parts/mile_pairs}) USING (latitude, longitude)
QUALIFY row_number() OVER (PARTITION BY latitude, longitude ORDER BY distance_m, postcode) = 1
