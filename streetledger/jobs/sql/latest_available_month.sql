SELECT catalogue_id,
       coalesce(list_max(months),
                strftime(make_timestamp(epoch_us(fetched_at)) - INTERVAL 2 MONTH, '%Y-%m'))
           AS latest_month,
       list_max(months) IS NULL AS used_fallback
FROM (${parts/catalogue_months})
