SELECT target_month, 'ALL_BT' AS postcode_district, 'SUCCESS' AS status,
       kept::INT AS records_found, kept::INT AS records_written, rows_before,
       CASE WHEN kept > 0 THEN kept ELSE rows_before END AS rows_after
FROM (${parts/backfill_months})
