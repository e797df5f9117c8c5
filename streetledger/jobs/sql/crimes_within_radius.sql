SELECT persistent_id, api_id, category_name, crime_month, street_name, c.latitude, c.longitude,
       ${parts/distance} AS distance_m
FROM (SELECT *, {'latitude': 54.6::DOUBLE, 'longitude': -5.93::DOUBLE} AS p FROM crimes) c
WHERE ${parts/located} AND distance_m <= 500
