CASE WHEN regexp_full_match(crime_month, '\d{4}-\d{2}') AND crime_month >= '0001'
     THEN TRY_CAST(crime_month || '-01' AS DATE) END
