WITH editions AS (
    SELECT *, row_number() OVER (PARTITION BY source_month ORDER BY downloaded_at DESC) AS age
    FROM (SELECT DISTINCT source_month, downloaded_at FROM (${parts/street_file_lines}))
    QUALIFY age <= 2 AND count(*) OVER (PARTITION BY source_month) >= 2
), alike AS (
    SELECT k.* EXCLUDE (downloaded_at, archive_id, entry_path, line_no),
           count(*) FILTER (age = 2) AS earlier, count(*) FILTER (age = 1) AS later
    FROM (${parts/kept_lines}) k JOIN editions USING (source_month, downloaded_at)
    GROUP BY ALL
)
SELECT source_month, category, sum(earlier)::BIGINT AS old_rows, sum(later)::BIGINT AS new_rows,
       sum(least(earlier, later))::BIGINT AS unchanged,
       new_rows - unchanged AS added, old_rows - unchanged AS removed
FROM alike
GROUP BY 1, 2
