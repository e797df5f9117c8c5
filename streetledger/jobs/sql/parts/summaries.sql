-- The summary of each `area` in the relation `matches`.
SELECT *
FROM (
    SELECT area, sum(total)::BIGINT AS total_crimes,
           list({'category_name': category_name, 'total': total, 'recent': total}
                ORDER BY total DESC, category_name) AS by_category
    FROM (SELECT area, category_name, count(*) AS total FROM matches GROUP BY ALL)
    GROUP BY area
) JOIN (
    SELECT area,
           list({'crime_month': crime_month, 'total': total} ORDER BY crime_month) AS monthly_trend
    FROM (SELECT area, crime_month, count(*) AS total FROM matches GROUP BY ALL)
    GROUP BY area
) USING (area)
