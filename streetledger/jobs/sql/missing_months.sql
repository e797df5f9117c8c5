WITH due AS (
    SELECT postcode_district,
           unnest((SELECT list(available_month) FROM (${available_months}))) AS target_month
    FROM (SELECT DISTINCT postcode_district FROM scrape_runs)
)
SELECT postcode_district, target_month, count(run_id) AS attempts,
       last(status ORDER BY started_at, run_id) AS last_status, max(started_at) AS last_started_at
FROM due LEFT JOIN scrape_runs USING (postcode_district, target_month)
GROUP BY 1, 2
HAVING count(*) FILTER (status = 'SUCCESS') = 0
