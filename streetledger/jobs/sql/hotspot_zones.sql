WITH RECURSIVE busy AS (
    SELECT * FROM (${parts/recent_points}) WHERE total_crimes >= 3
), links AS (
    SELECT p.id, c.id AS neighbour
    FROM busy p JOIN busy c ON c.latitude BETWEEN p.latitude - 0.0015 AND p.latitude + 0.0015
    WHERE ${parts/distance} <= 150
), reach (id, other) AS (
    SELECT id, id FROM busy
    UNION
    SELECT reach.id, neighbour FROM reach JOIN links ON links.id = other
)
SELECT busy.latitude, busy.longitude, busy.total_crimes,
       named.latitude AS zone_latitude, named.longitude AS zone_longitude,
       count(*) OVER (PARTITION BY zone_id) AS zone_points,
       (sum(busy.total_crimes) OVER (PARTITION BY zone_id))::BIGINT AS zone_crimes
FROM busy
JOIN (SELECT id, min(other) AS zone_id FROM reach GROUP BY id) USING (id)
JOIN busy named ON named.id = zone_id
