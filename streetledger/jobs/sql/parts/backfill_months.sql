-- Each month of a backfill, with its kept and undated lines and the rows stored for it so far.
SELECT source_month AS target_month, coalesce(kept, 0) AS kept, coalesce(undated, 0) AS undated,
       (SELECT count(*) FROM crimes WHERE source_endpoint = 'bulk-csv-archive/' || source_month)
           AS rows_before
FROM (${archive_month_selection})
LEFT JOIN (
    SELECT source_month, count(*) AS kept, count(*) - count(crime_date) AS undated
    FROM (${parts/backfill_lines})
    GROUP BY ALL
) USING (source_month)
WHERE in_backfill
