SELECT latitude, longitude, count(*) AS total_crimes,
       row_number() OVER (ORDER BY latitude, longitude) AS id
FROM (${parts/located_crimes})
WHERE crime_date >= DATE '2023-06-15'
GROUP BY latitude, longitude
