SELECT postcode, count(*) AS total_crimes, max(crime_date) AS last_seen
FROM (${parts/recent_nearby_crimes})
GROUP BY ALL
