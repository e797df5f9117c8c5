WITH spelled AS (
    SELECT latitude, longitude, crime_date,
           CASE WHEN regexp_matches(street_name, '[^\x00-\x20]') THEN street_name END AS spelling,
           count(spelling) OVER (PARTITION BY latitude, longitude, spelling) AS uses
    FROM (${parts/located_crimes})
)
SELECT latitude, longitude, first(spelling ORDER BY uses DESC, spelling) AS street_name,
       count(DISTINCT spelling) AS spellings, count(*) AS total_crimes, max(crime_date) AS last_seen
FROM spelled
GROUP BY ALL
