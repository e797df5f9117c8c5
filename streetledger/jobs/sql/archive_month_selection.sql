WITH editions AS (
    SELECT source_month, downloaded_at, count(DISTINCT (archive_id, entry_path)) AS n
    FROM (${parts/street_file_lines})
    GROUP BY ALL
)
SELECT source_month, count(*) AS downloads, max(editions.downloaded_at) AS downloaded_at,
       arg_max(n, editions.downloaded_at) AS files,
       (row_number() OVER (ORDER BY source_month DESC))::INT AS recency,
       recency <= 24 AS in_backfill
FROM editions
GROUP BY source_month
