SELECT postcode, count(crime_date) AS total_crimes
FROM (${parts/located_postcodes}) LEFT JOIN (${parts/recent_nearby_crimes}) USING (postcode)
GROUP BY ALL
