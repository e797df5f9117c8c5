WITH placed AS (
    SELECT zoom, floor((longitude + 180) / 360 * 2 ** zoom)::INT AS tile_x,
           floor((1 - asinh(tan(radians(latitude))) / pi()) / 2 * 2 ** zoom)::INT AS tile_y,
           latitude, longitude, category,
           count(*) OVER (PARTITION BY zoom, tile_x, tile_y, category) AS alike
    FROM (SELECT *, unnest([10, 13, 16]) AS zoom FROM crimes)
    WHERE crime_date >= DATE '2023-06-15'
      AND latitude BETWEEN -85 AND 85 AND longitude >= -180 AND longitude < 180
)
SELECT zoom, tile_x, tile_y, count(*) AS total_crimes,
       count(DISTINCT (latitude, longitude)) AS points,
       first(category ORDER BY alike DESC, category) AS top_category
FROM placed
GROUP BY ALL
