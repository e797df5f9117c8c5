SELECT archive_id, entry_path, line_no, reject_reason, line_text
FROM (${parts/checked_lines})
WHERE reject_reason IS NOT NULL
