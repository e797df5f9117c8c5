WITH parsed AS (
    SELECT boundary_id, postcode_district,
           list_transform(string_split(polygon, ':'), lambda v: list_transform(
               list_transform(string_split(v, ','), lambda n: trim(n, ' ')), ${parts/decimal}
           )) AS ring
    FROM district_boundaries
), rings AS (
    SELECT *, unnest(range(1, len(ring) + 1)) AS i
    FROM parsed
    WHERE len(ring) >= 3
      AND len(list_filter(ring, lambda v: len(v) = 2 AND list_count(v) = 2)) = len(ring)
), edges AS (
    SELECT boundary_id, postcode_district,
           least(ring[i], ring[i % len(ring) + 1]) AS low,
           greatest(ring[i], ring[i % len(ring) + 1]) AS high
    FROM rings
)
SELECT boundary_id, postcode_district, latitude, longitude
FROM edges
JOIN (SELECT DISTINCT latitude, longitude FROM (${parts/located_crimes}))
  ON latitude >= low[1] AND latitude < high[1]
WHERE low[2] + (latitude - low[1]) * (high[2] - low[2]) / (high[1] - low[1]) > longitude
GROUP BY ALL
HAVING count(*) % 2 = 1
