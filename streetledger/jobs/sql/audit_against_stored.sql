WITH held AS (
    SELECT CASE WHEN bulk THEN 'ALL_BT' ELSE postcode_district END AS postcode_district,
           CASE WHEN bulk THEN source_endpoint[18:] ELSE crime_month END AS target_month,
           count(*) AS n
    FROM (SELECT *, starts_with(source_endpoint, 'bulk-csv-archive/') AS bulk FROM crimes)
    GROUP BY 1, 2
), logged AS (
    SELECT postcode_district, target_month, count(*) AS runs, sum(records_written) AS written
    FROM scrape_runs
    WHERE status = 'SUCCESS'
    GROUP BY ALL
)
SELECT postcode_district, target_month, coalesce(n, 0) AS stored_rows,
       coalesce(runs, 0) AS successful_runs, coalesce(written, 0)::BIGINT AS audited_rows,
       stored_rows - audited_rows AS difference
FROM held FULL JOIN logged USING (postcode_district, target_month)
WHERE difference <> 0
