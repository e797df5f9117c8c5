SELECT archive_id AS zip_id, entry_path, source_month,
       row_number() OVER (PARTITION BY archive_id, entry_path ORDER BY line_no) - 1 AS line_no,
       line_text
FROM (${parts/street_file_lines})
WHERE regexp_matches(line_text, '[^\x00-\x20]')
