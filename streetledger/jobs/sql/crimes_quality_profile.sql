SELECT postcode_district, count(*) AS row_count,
       count(*) FILTER (latitude IS NULL OR longitude IS NULL) AS no_coordinates,
       count(*) FILTER (latitude IS NOT NULL AND longitude IS NOT NULL
                        AND (latitude = 0 AND longitude = 0 OR NOT (${parts/located})))
           AS bad_coordinates,
       count(*) FILTER (regexp_full_match(coalesce(street_name, ''), '[\x00-\x20]*')) AS no_street,
       count(*) FILTER (regexp_full_match(category, '[\x00-\x20]*')) AS no_category,
       count(*) FILTER (crime_date = DATE '1970-01-01') AS undated,
       count(*) FILTER (crime_date > DATE '2024-06-15') AS future_dated,
       max(scraped_at) AS last_scraped_at
FROM crimes
GROUP BY postcode_district
