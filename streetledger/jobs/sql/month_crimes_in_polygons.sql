SELECT boundary_id, persistent_id, api_id, category, street_name, latitude, longitude
FROM (${parts/points_in_boundaries}) JOIN crimes USING (latitude, longitude)
WHERE crime_month = '2024-01'
