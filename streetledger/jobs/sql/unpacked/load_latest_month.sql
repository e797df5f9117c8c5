WITH loaded AS (
    SELECT *
    FROM (${unpacked/archive_backfill})
    WHERE source_month = (SELECT max(source_month) FROM (${parts/street_file_lines}))
)
${parts/counts_after_reload}
