WITH reloaded AS MATERIALIZED (${parts/reloaded_crimes})
FROM (
    WITH crimes AS (FROM reloaded), streets AS (
        SELECT postcode_district, count(*) AS street_points,
               first(street_name ORDER BY total_crimes DESC, street_name) AS top_street,
               max(total_crimes) AS top_street_crimes
        FROM (${street_hotspots})
        GROUP BY ALL
    )
    SELECT postcode_district, all_crimes, coalesce(total_crimes_12m, 0) AS total_crimes_12m,
           coalesce(avg_crimes_per_month, 0) AS avg_crimes_per_month,
           crimes_prior, yoy_change_pct, trend,
           coalesce(street_points, 0) AS street_points, top_street, top_street_crimes
    FROM (SELECT postcode_district, count(*) AS all_crimes FROM crimes GROUP BY ALL)
    LEFT JOIN (${district_score_12m}) USING (postcode_district)
    LEFT JOIN (${district_yoy_trend}) USING (postcode_district)
    LEFT JOIN streets USING (postcode_district)
)
