SELECT street_name, latitude, longitude, count(*) AS estimated_crimes,
       (sum(count(*)) OVER ())::BIGINT AS all_crimes
FROM crimes
WHERE street_name IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY 1, 2, 3
QUALIFY estimated_crimes * 2000 >= all_crimes
