-- The crimes by source once the relation `loaded` has replaced its months.
SELECT CASE WHEN starts_with(source_endpoint, 'bulk-csv-archive/') THEN source_endpoint
            ELSE 'api' END AS source,
       crime_date, category, count(*) AS row_count
FROM (FROM crimes ANTI JOIN loaded USING (source_endpoint) UNION ALL BY NAME FROM loaded)
GROUP BY ALL
