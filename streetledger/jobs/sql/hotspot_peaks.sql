WITH RECURSIVE points AS (
    ${parts/recent_points}
), moves AS (
    SELECT p.id, first(c.id ORDER BY c.total_crimes DESC, c.id) AS target
    FROM points p JOIN points c ON c.latitude BETWEEN p.latitude - 0.0025 AND p.latitude + 0.0025
    WHERE ${parts/distance} <= 250
    GROUP BY p.id
), climbs (carried, id, steps) AS (
    SELECT total_crimes, id, 0 FROM points
    UNION ALL
    SELECT carried, target, steps + 1 FROM climbs JOIN moves USING (id) WHERE target <> id
)
SELECT latitude, longitude, total_crimes, count(*) AS catchment_points,
       sum(carried)::BIGINT AS catchment_crimes, max(steps) AS max_steps
FROM climbs JOIN moves USING (id) JOIN points USING (id)
WHERE target = id
GROUP BY ALL
