SELECT available_month, count(*) AS catalogues,
       min(fetched_at) AS first_listed_at, max(fetched_at) AS last_listed_at
FROM (SELECT fetched_at, unnest(months) AS available_month FROM (${parts/catalogue_months}))
GROUP BY ALL
