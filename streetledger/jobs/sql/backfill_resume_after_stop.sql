WITH done AS (
    SELECT target_month
    FROM scrape_runs
    WHERE postcode_district = 'ALL_BT'
    GROUP BY target_month
    HAVING last(status ORDER BY started_at, run_id) = 'SUCCESS'
)
SELECT target_month, CASE WHEN done.target_month IS NULL THEN 'loaded' ELSE 'skipped' END AS action,
       (CASE WHEN done.target_month IS NULL THEN kept ELSE 0 END)::INT AS records_written,
       CASE WHEN records_written > 0 THEN kept ELSE rows_before END AS rows_after
FROM (${parts/backfill_months}) LEFT JOIN done USING (target_month)
