SELECT crime_date, count(*) AS row_count,
       count(DISTINCT (postcode_district, category)) AS kept_by_table_key,
       count(DISTINCT (postcode_district, category, street_name, latitude, longitude))
           AS kept_by_street_key,
       count(DISTINCT persistent_id) FILTER (${parts/identified})
           + count(*) FILTER (NOT ${parts/identified}) AS kept_by_persistent_id
FROM crimes
GROUP BY crime_date
