WITH incidents AS (
    SELECT *, e ->> 'persistent_id' AS persistent_id, coalesce(e ->> 'category', '') AS category,
           coalesce(e ->> 'month', '') AS crime_month,
           list_transform(
               list_transform(e ->> ['$.location.latitude', '$.location.longitude'], ${parts/trim}),
               ${parts/decimal}) AS place
    FROM (SELECT * EXCLUDE (body), unnest(${parts/objects}) AS e FROM api_responses)
)
SELECT CASE WHEN ${parts/identified} THEN persistent_id END AS persistent_id,
       TRY_CAST(e ->> 'id' AS BIGINT) AS api_id, category,
       coalesce(array_to_string(
           [upper(w[1]) || w[2:] FOR w IN string_split(category, '-') IF w <> ''], ' '), '')
           AS category_name,
       crime_month, coalesce(${parts/crime_date}, DATE '1970-01-01') AS crime_date,
       postcode_district, e ->> '$.location.street.name' AS street_name,
       TRY_CAST(e ->> '$.location.street.id' AS BIGINT) AS street_id,
       place[1] AS latitude, place[2] AS longitude, e ->> 'location_type' AS location_type,
       e ->> '$.outcome_status.category' AS outcome_category,
       e ->> '$.outcome_status.date' AS outcome_date, fetched_at AS scraped_at, source_endpoint
FROM incidents
