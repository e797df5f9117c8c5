SELECT postcode,
       (row_number() OVER (
           PARTITION BY postcode ORDER BY sum(n) DESC, street_name, latitude, longitude
       ))::INT AS hotspot_rank,
       street_name, latitude, longitude, sum(n)::BIGINT AS total_crimes,
       list({'category_name': category_name, 'total': n} ORDER BY category_name) AS crime_types
FROM (
    SELECT postcode, street_name, latitude, longitude, category_name, count(*) AS n
    FROM (${parts/recent_nearby_crimes})
    WHERE street_name IS NOT NULL
    GROUP BY ALL
)
GROUP BY postcode, street_name, latitude, longitude
QUALIFY hotspot_rank <= 20
