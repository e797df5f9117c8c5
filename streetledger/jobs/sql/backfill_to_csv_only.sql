SELECT 'crimes_ALL_BT_' || source_month || '.csv' AS file_name, * EXCLUDE (source_month)
FROM (${parts/backfill_lines})
