SELECT target_month, kept::INT AS records_written, kept AS table_rows, kept AS csv_rows,
       undated + (SELECT count(*) FROM (${parts/backfill_lines})
                  WHERE source_month = target_month AND crime_month = '1970-01')
           AS table_epoch_dates,
       undated AS csv_empty_dates
FROM (${parts/backfill_months})
