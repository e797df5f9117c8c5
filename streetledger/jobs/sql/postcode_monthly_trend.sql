SELECT postcode, crime_month, count(*) AS total FROM (${parts/recent_nearby_crimes}) GROUP BY ALL
