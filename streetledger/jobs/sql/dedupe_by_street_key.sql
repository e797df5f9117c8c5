-- Among rows loaded at the same time, the greatest in column order is taken.
SELECT *, count(*) OVER same_key AS merged_rows
FROM crimes
WINDOW same_key AS (
    PARTITION BY postcode_district, crime_date, category, street_name, latitude, longitude
)
QUALIFY row_number() OVER (same_key ${parts/last_loaded_first}) = 1
