SELECT postcode_district, crime_month, crime_date, category, category_name,
       count(*) AS crime_count, max(scraped_at) AS last_scraped_at
FROM crimes
GROUP BY ALL
