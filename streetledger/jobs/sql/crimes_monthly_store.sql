SELECT (year(crime_date) * 100 + month(crime_date))::INT AS month_key, count(*) AS row_count,
       count(DISTINCT postcode_district) AS districts, count(DISTINCT category) AS categories,
       min(scraped_at) AS first_scraped_at, max(scraped_at) AS last_scraped_at
FROM crimes
GROUP BY ALL
