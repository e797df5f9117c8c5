SELECT archive_id, entry_path, line_no, len(fields)::INT AS field_count, fields
FROM (${parts/data_lines})
