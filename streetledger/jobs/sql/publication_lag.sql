SELECT kind, lag_months::INT AS lag_months, count(*) AS incidents
FROM (
    SELECT CASE WHEN starts_with(source_endpoint, 'bulk-csv-archive/') THEN 'bulk'
                ELSE 'feed' END AS kind,
           datediff('month', crime_date, make_timestamp(epoch_us(scraped_at))) AS lag_months
    FROM crimes
    WHERE crime_date <> DATE '1970-01-01'
    QUALIFY NOT ${parts/identified}
         OR row_number() OVER (PARTITION BY persistent_id ORDER BY scraped_at, kind, lag_months) = 1
)
GROUP BY ALL
