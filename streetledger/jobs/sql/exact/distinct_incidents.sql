SELECT postcode_district, count(*) AS row_count,
       count(DISTINCT persistent_id) FILTER (${parts/identified}) AS distinct_incidents
FROM crimes
GROUP BY ROLLUP (postcode_district)
