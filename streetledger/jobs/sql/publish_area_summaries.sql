WITH matches AS (SELECT postcode AS area, * FROM (${parts/recent_nearby_crimes}))
SELECT postcode, latitude, longitude, 500 AS radius_metres, 12 AS months_analysed,
       coalesce(total_crimes, 0) AS total_crimes, coalesce(by_category, []) AS by_category,
       coalesce(monthly_trend, []) AS monthly_trend
FROM (${parts/located_postcodes}) LEFT JOIN (${parts/summaries}) ON area = postcode
