SELECT * EXCLUDE (last_scraped_at) FROM (${stream_district_month_counts})
