SELECT postcode_key, latitude, longitude, fetched_at, lookup_id
FROM (${parts/lookups})
WHERE usable
QUALIFY row_number() OVER (PARTITION BY postcode_key ORDER BY fetched_at DESC, lookup_id DESC) = 1
