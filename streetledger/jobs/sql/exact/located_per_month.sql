SELECT crime_month, count(*) AS total_crimes, count(DISTINCT (latitude, longitude)) AS points
FROM (${parts/located_crimes})
GROUP BY ALL
