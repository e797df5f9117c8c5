SELECT postcode, category_name, count(*) AS total, count(*) AS recent
FROM (${parts/recent_nearby_crimes})
GROUP BY ALL
