SELECT * REPLACE (coalesce(crime_date, DATE '1970-01-01') AS crime_date)
FROM (${parts/backfill_lines})
