SELECT 'crimes' AS object_name, 'table' AS object_type, count(*) AS row_count FROM crimes
UNION ALL SELECT 'scrape_runs', 'table', count(*) FROM scrape_runs
UNION ALL SELECT 'v_crime_by_postcode_month', 'view', count(*) FROM (${district_month_counts})
UNION ALL SELECT 'v_crime_score_12m', 'view', count(*) FROM (${district_score_12m})
UNION ALL SELECT 'v_crime_yoy_trend', 'view', count(*) FROM (${district_yoy_trend})
UNION ALL SELECT 'v_street_hotspots', 'view', count(*) FROM (${street_hotspots})
