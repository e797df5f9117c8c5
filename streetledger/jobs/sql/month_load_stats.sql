SELECT l.downloaded_at, l.source_month AS target_month,
       count(DISTINCT (archive_id, entry_path)) AS files,
       count(k.category) AS records_found, count(k.category) AS records_written,
       count(r.reject_reason) AS malformed,
       count(*) FILTER (k.crime_month <> l.source_month) AS other_month,
       count(k.category) - count(k.crime_date) AS undated
FROM (${parts/street_file_lines}) l
LEFT JOIN (${street_csv_normalise}) k USING (archive_id, entry_path, line_no)
LEFT JOIN (${street_csv_rejects}) r USING (archive_id, entry_path, line_no)
GROUP BY 1, 2
