SELECT postcode_district, month_start, n AS crime_count,
       sum(n) OVER (
           PARTITION BY postcode_district ORDER BY month_start
           ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING
       ) / 12 AS baseline,
       CASE WHEN n > 2 * baseline THEN 'spike' WHEN n < baseline / 2 THEN 'drop' END AS direction
FROM (${parts/district_months})
QUALIFY month_start >= DATE '2022-06-01' AND baseline >= 5 AND direction IS NOT NULL
