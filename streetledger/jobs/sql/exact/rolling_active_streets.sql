SELECT category, month_start, count(*) AS total_crimes_12m,
       count(DISTINCT (latitude, longitude)) AS active_points
FROM (
    SELECT *, (date_trunc('month', crime_date) + to_months(unnest(range(12))))::DATE AS month_start
    FROM (${parts/located_crimes})
)
WHERE month_start BETWEEN DATE '2022-05-01' AND DATE '2024-05-01'
GROUP BY ALL
