WITH known AS (
    SELECT ${parts/postcode_key} AS postcode_key, *
    FROM postcodes
    WHERE postcode_key <> ''
    QUALIFY row_number() OVER (PARTITION BY postcode_key ORDER BY postcode) = 1
), news AS (
    SELECT *
    FROM (${parts/lookups})
    WHERE usable OR http_status = 404
    QUALIFY row_number()
        OVER (PARTITION BY postcode_key ORDER BY fetched_at DESC, lookup_id DESC) = 1
)
SELECT postcode_key, latitude, longitude, 'unchanged' AS change_type
FROM known ANTI JOIN news USING (postcode_key)
UNION ALL
SELECT postcode_key, news.latitude, news.longitude,
       CASE WHEN known.postcode IS NULL THEN 'inserted'
            WHEN known.latitude = news.latitude AND known.longitude = news.longitude
                THEN 'unchanged'
            ELSE 'updated' END
FROM news LEFT JOIN known USING (postcode_key)
WHERE usable
