-- Every district with every month from 2021-06 to 2024-05.
SELECT postcode_district, month_start, coalesce(n, 0) AS n
FROM (
    SELECT postcode_district,
           unnest(generate_series(DATE '2021-06-01', DATE '2024-05-01', INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM (SELECT DISTINCT postcode_district FROM crimes)
) LEFT JOIN (
    SELECT postcode_district, date_trunc('month', crime_date)::DATE AS month_start, count(*) AS n
    FROM crimes
    GROUP BY ALL
) USING (postcode_district, month_start)
