SELECT *
FROM (SELECT ${parts/postcode_key} AS postcode_key, * FROM (${parts/located_postcodes}))
QUALIFY row_number() OVER (PARTITION BY postcode_key ORDER BY postcode) = 1
