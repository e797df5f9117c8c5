SELECT postcode, split_part(postcode, ' ', 1) AS postcode_district, total_crimes,
       (rank() OVER (ORDER BY total_crimes DESC) - 1) / count(*) OVER () AS safer_than_share,
       rank() OVER (PARTITION BY postcode_district ORDER BY total_crimes) AS district_rank
FROM (${parts/postcode_totals})
