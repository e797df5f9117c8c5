-- Every located postcode with each distinct crime position within a mile.
SELECT p.postcode, c.latitude, c.longitude, ${parts/distance} AS distance_m
FROM (${parts/located_postcodes}) p
JOIN (SELECT DISTINCT latitude, longitude FROM (${parts/located_crimes})) c
  ON c.latitude BETWEEN p.latitude - 0.015 AND p.latitude + 0.015
WHERE distance_m <= 1609.344
