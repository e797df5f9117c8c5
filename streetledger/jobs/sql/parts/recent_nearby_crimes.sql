SELECT * FROM (${parts/nearby_crimes}) WHERE crime_date >= DATE '2023-06-15'
