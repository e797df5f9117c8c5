-- Each request with every crime in its circle and period.
SELECT request_id, request_type, crimes.*
FROM (
    SELECT request_id, request_type, since, c.latitude, c.longitude
    FROM (${parts/searches}) p
    JOIN (SELECT DISTINCT latitude, longitude FROM (${parts/located_crimes})) c
      ON c.latitude BETWEEN p.latitude - radius_metres / 1e5 AND p.latitude + radius_metres / 1e5
    WHERE ${parts/distance} <= radius_metres
) JOIN crimes USING (latitude, longitude)
WHERE crime_date >= since
