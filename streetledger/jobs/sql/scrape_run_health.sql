SELECT target_month, count(*) AS runs, count(DISTINCT postcode_district) AS districts,
       count(*) FILTER (status = 'SUCCESS') AS succeeded,
       count(*) FILTER (status = 'FAILED') AS failed,
       count(*) FILTER (completed_at IS NULL) AS unfinished,
       coalesce(sum(records_written) FILTER (status = 'SUCCESS'), 0)::BIGINT AS records_written,
       median(took) FILTER (took >= 0) AS median_seconds,
       max(took) FILTER (took >= 0) AS max_seconds
FROM (SELECT *, (epoch_us(completed_at) - epoch_us(started_at)) / 1e6 AS took FROM scrape_runs)
GROUP BY target_month
