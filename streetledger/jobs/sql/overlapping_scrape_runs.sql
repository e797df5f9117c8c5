SELECT a.run_id AS run_id_a, b.run_id AS run_id_b, postcode_district, target_month,
       (epoch_us(least(a.completed_at, b.completed_at))
        - epoch_us(greatest(a.started_at, b.started_at))) / 1e6 AS overlap_seconds
FROM scrape_runs a JOIN scrape_runs b USING (postcode_district, target_month)
WHERE a.run_id < b.run_id AND a.completed_at IS NOT NULL AND b.completed_at IS NOT NULL
  AND overlap_seconds > 0
