SELECT postcode_district, category, count(*) AS crime_count,
       count(*) / sum(count(*)) OVER (PARTITION BY postcode_district) AS district_share,
       sum(count(*)) OVER (PARTITION BY category) / sum(count(*)) OVER () AS overall_share,
       district_share / overall_share AS concentration
FROM crimes
WHERE crime_date >= DATE '2023-06-15'
GROUP BY 1, 2
