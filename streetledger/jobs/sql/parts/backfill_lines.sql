SELECT kept.* EXCLUDE (downloaded_at, archive_id, entry_path, line_no)
FROM (${parts/kept_lines}) kept
JOIN (${archive_month_selection}) USING (source_month, downloaded_at)
WHERE in_backfill
