SELECT *, count(*) OVER (PARTITION BY persistent_id) AS sightings,
       min(scraped_at) OVER (PARTITION BY persistent_id) AS first_seen_at
FROM (${api_response_load})
WHERE persistent_id IS NOT NULL
QUALIFY ${parts/is_latest_version}
