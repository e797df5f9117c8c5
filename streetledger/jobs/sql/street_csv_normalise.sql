SELECT * EXCLUDE (downloaded_at) FROM (${parts/kept_lines})
