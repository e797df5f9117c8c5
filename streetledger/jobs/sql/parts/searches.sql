-- Each distinct request with its centre, radius and first day.
SELECT r.*, centres.latitude, centres.longitude, centres.latitude IS NOT NULL AS found,
       coalesce(radius_m, 500) AS radius_metres,
       CASE WHEN request_type = 'summary' THEN coalesce(months_back, 12) ELSE 12 END
           AS months_analysed,
       (make_timestamp(epoch_us(requested_at))::DATE - to_months(months_analysed))::DATE AS since
FROM (SELECT DISTINCT *, ${parts/postcode_key} AS postcode_key FROM search_requests) r
LEFT JOIN (${parts/centres}) centres USING (postcode_key)
