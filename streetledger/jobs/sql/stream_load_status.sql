WITH ordered AS (
    SELECT *, count(*) FILTER (status = 'SUCCESS') OVER (
               PARTITION BY postcode_district ORDER BY started_at DESC, run_id DESC
           ) AS successes_since
    FROM scrape_runs
)
SELECT postcode_district, count(*) AS runs,
       last(status ORDER BY started_at, run_id) AS last_status, max(started_at) AS last_started_at,
       max(target_month) FILTER (status = 'SUCCESS') AS newest_loaded_month,
       count(*) FILTER (status = 'FAILED' AND successes_since = 0) AS failures_since_success
FROM ordered
GROUP BY postcode_district
