-- The crimes once a backfill has replaced its months.
WITH loaded AS (${unpacked/archive_backfill})
FROM crimes ANTI JOIN loaded USING (source_endpoint) UNION ALL BY NAME FROM loaded
