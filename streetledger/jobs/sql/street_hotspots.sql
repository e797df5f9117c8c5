SELECT postcode_district, street_name, latitude, longitude,
       count(*) AS total_crimes, max(crime_date) AS last_seen
FROM crimes
WHERE crime_date >= DATE '2023-06-15' AND street_name IS NOT NULL AND latitude IS NOT NULL
GROUP BY ALL
