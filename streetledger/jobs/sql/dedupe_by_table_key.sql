-- Among rows loaded at the same time, the greatest in column order is taken.
SELECT *, count(*) OVER (PARTITION BY postcode_district, crime_date, category) AS merged_rows
FROM crimes
QUALIFY row_number() OVER (
    PARTITION BY postcode_district, crime_date, category ${parts/last_loaded_first}
) = 1
