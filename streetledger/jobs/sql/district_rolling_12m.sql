SELECT postcode_district, month_start, n AS crimes_in_month,
       (sum(n) OVER (PARTITION BY postcode_district ORDER BY month_start ROWS 11 PRECEDING))::BIGINT
           AS total_crimes_12m,
       round_even(total_crimes_12m * 10 / 12, 0) / 10 AS avg_crimes_per_month
FROM (${parts/district_months})
QUALIFY month_start >= DATE '2022-05-01'
