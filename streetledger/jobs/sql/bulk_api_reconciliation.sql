WITH points AS (
    SELECT crime_date, category, latitude, longitude,
           count(*) FILTER (starts_with(source_endpoint, 'bulk-csv-archive/')) AS bulk,
           count(*) - bulk AS feed
    FROM crimes
    GROUP BY 1, 2, 3, 4
)
SELECT crime_date, category, sum(bulk)::BIGINT AS bulk_rows, sum(feed)::BIGINT AS api_rows,
       coalesce(sum(least(bulk, feed)) FILTER (latitude IS NOT NULL AND longitude IS NOT NULL),
                0)::BIGINT AS matched,
       bulk_rows - matched AS bulk_only, api_rows - matched AS api_only
FROM points
GROUP BY 1, 2
