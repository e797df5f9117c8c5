SELECT crime_date >= DATE '2024-01-01' AS is_test, postcode_district, category,
       count(*) AS cases, count(*) FILTER (outcome_category = 'No suspect found') AS unsolved
FROM crimes
WHERE outcome_category <> 'Still under review'
GROUP BY ALL
