SELECT postcode_district, latitude, longitude, category, crime_month
FROM (${parts/located_crimes})
WHERE crime_date >= DATE '2023-06-15'
