SELECT downloaded_at, archive_id, entry_path, line_no, source_month,
       trim(regexp_replace(lower(coalesce(fields[10], '')), '[^a-z0-9]+', '-', 'g'), '-')
           AS category,
       coalesce(fields[10], '') AS category_name,
       coalesce(nullif(fields[2], ''), source_month) AS crime_month,
       ${parts/crime_date} AS crime_date,
       'NI' AS postcode_district, nullif(fields[7], '') AS street_name,
       place[2] AS latitude, place[1] AS longitude, 'Force' AS location_type,
       nullif(fields[11], '') AS outcome_category,
       'bulk-csv-archive/' || source_month AS source_endpoint
FROM (${parts/checked_lines})
WHERE reject_reason IS NULL
