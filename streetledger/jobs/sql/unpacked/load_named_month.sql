WITH loaded AS (SELECT * FROM (${unpacked/archive_backfill}) WHERE source_month = '2024-01')
${parts/counts_after_reload}
