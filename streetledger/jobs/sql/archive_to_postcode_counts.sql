WITH counts AS (
    SELECT p.postcode, c.category, count(*) AS n
    FROM (${parts/located_postcodes}) p
    JOIN (SELECT * FROM (${parts/backfill_lines}) WHERE ${parts/located}) c
      ON c.latitude BETWEEN p.latitude - 0.005 AND p.latitude + 0.005
    WHERE crime_date >= DATE '2023-06-15' AND ${parts/distance} <= 500
    GROUP BY ALL
)
SELECT postcode, coalesce(sum(n), 0)::BIGINT AS total_crimes,
       first(category ORDER BY n DESC, category) AS top_category,
       coalesce(max(n), 0) AS top_category_crimes
FROM (${parts/located_postcodes}) LEFT JOIN counts USING (postcode)
GROUP BY postcode
