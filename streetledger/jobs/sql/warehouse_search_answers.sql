WITH reloaded AS MATERIALIZED (${parts/reloaded_crimes}),
updated AS MATERIALIZED (${postcode_points_upsert})
FROM (
    WITH crimes AS (FROM reloaded),
    postcodes AS (SELECT postcode_key AS postcode, latitude, longitude FROM updated),
    lists AS (
        SELECT request_id,
               list({'street_name': street_name, 'latitude': latitude, 'longitude': longitude,
                     'total_crimes': total_crimes} ORDER BY hotspot_rank) AS hotspots
        FROM (${answer_hotspot_requests})
        GROUP BY ALL
    )
    SELECT request_id, request_type, asked.found, latitude, longitude,
           total_crimes, by_category, monthly_trend,
           CASE WHEN asked.found AND request_type = 'hotspots' THEN coalesce(hotspots, []) END
               AS hotspots
    FROM (${parts/searches}) asked
    LEFT JOIN (${answer_summary_requests}) USING (request_id)
    LEFT JOIN lists USING (request_id)
    WHERE request_type IN ('summary', 'hotspots')
)
