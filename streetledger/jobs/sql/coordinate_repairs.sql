WITH points AS (
    SELECT street_name, latitude, longitude, count(*) AS crimes, ${parts/located} AS located
    FROM crimes
    WHERE regexp_matches(street_name, '[^\x00-\x20]')
      AND latitude IS NOT NULL AND longitude IS NOT NULL
    GROUP BY 1, 2, 3
), guesses AS (
    SELECT *, 'swapped' AS slip, longitude AS lat, latitude AS lng FROM points
    UNION ALL SELECT *, 'latitude_decimal_point', latitude / 10, longitude FROM points
    UNION ALL SELECT *, 'longitude_decimal_point', latitude, longitude / 10 FROM points
    UNION ALL SELECT *, 'longitude_sign', latitude, -longitude FROM points
)
SELECT g.street_name, g.latitude, g.longitude, g.crimes, slip,
       p.latitude AS repaired_latitude, p.longitude AS repaired_longitude
FROM guesses g
JOIN points p
  ON p.street_name = g.street_name
 AND round_even(p.latitude * 1e6, 0) = round_even(lat * 1e6, 0)
 AND round_even(p.longitude * 1e6, 0) = round_even(lng * 1e6, 0)
WHERE p.located AND (p.crimes > g.crimes OR NOT g.located)
  AND (round_even(g.latitude * 1e6, 0) <> round_even(lat * 1e6, 0)
       OR round_even(g.longitude * 1e6, 0) <> round_even(lng * 1e6, 0))
QUALIFY row_number() OVER (
    PARTITION BY g.street_name, g.latitude, g.longitude
    ORDER BY p.crimes DESC, slip DESC, p.latitude DESC, p.longitude DESC
) = 1
