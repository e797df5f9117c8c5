WITH matches AS (SELECT request_id AS area, * FROM (${parts/searched_crimes}))
SELECT request_id, found, radius_metres, months_analysed,
       CASE WHEN found THEN coalesce(total_crimes, 0) END AS total_crimes,
       CASE WHEN found THEN coalesce(by_category, []) END AS by_category,
       CASE WHEN found THEN coalesce(monthly_trend, []) END AS monthly_trend
FROM (${parts/searches}) LEFT JOIN (${parts/summaries}) ON area = request_id
WHERE request_type = 'summary'
