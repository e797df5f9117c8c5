-- The change and its label for each row of the relation `years`.
SELECT *,
       round_even((crimes_current - crimes_prior) / nullif(crimes_prior, 0) * 100 * 10, 0) / 10 + 0
           AS yoy_change_pct,
       CASE WHEN coalesce(yoy_change_pct, 0) BETWEEN -10 AND 10 THEN 'STABLE'
            WHEN yoy_change_pct < 0 THEN 'DECREASING'
            ELSE 'INCREASING' END AS trend
FROM years
WHERE crimes_current > 0
