SELECT *, regexp_extract(entry_path, '([^/]*)-northern-ireland-street\.csv$', 1) AS source_month
FROM archive_lines
WHERE ends_with(entry_path, '-northern-ireland-street.csv')
