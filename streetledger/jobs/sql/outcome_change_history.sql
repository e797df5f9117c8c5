WITH readings AS (
    SELECT persistent_id, scraped_at, max(outcome_category) AS outcome_category
    FROM crimes
    WHERE ${parts/identified}
    GROUP BY ALL
), changes AS (
    SELECT *
    FROM readings
    WINDOW history AS (PARTITION BY persistent_id ORDER BY scraped_at)
    QUALIFY row_number() OVER history = 1
         OR outcome_category IS DISTINCT FROM lag(outcome_category) OVER history
)
SELECT persistent_id, (row_number() OVER history)::INT AS version_no, outcome_category,
       scraped_at AS valid_from, lead(scraped_at) OVER history AS valid_to
FROM changes
WINDOW history AS (PARTITION BY persistent_id ORDER BY scraped_at)
