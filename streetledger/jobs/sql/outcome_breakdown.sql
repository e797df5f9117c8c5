WITH incidents AS (
    SELECT category, outcome_category,
           CASE WHEN regexp_full_match(outcome_date, '\d{4}-\d{2}')
                 AND crime_date <> DATE '1970-01-01'
                THEN datediff('month', crime_date, TRY_CAST(outcome_date || '-01' AS DATE))
           END AS waited
    FROM (${dedupe_by_persistent_id})
)
SELECT category, outcome_category, count(*) AS incidents,
       count(*) / sum(count(*)) OVER (PARTITION BY category) AS share,
       count(*) FILTER (waited >= 0) AS timed, avg(waited) FILTER (waited >= 0) AS avg_months
FROM incidents
GROUP BY 1, 2
