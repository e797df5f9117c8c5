SELECT * EXCLUDE (downloaded_at, archive_id, entry_path, line_no)
         REPLACE (coalesce(crime_date, DATE '1970-01-01') AS crime_date)
FROM (${parts/kept_lines})
QUALIFY downloaded_at = max(downloaded_at) OVER (PARTITION BY source_month)
