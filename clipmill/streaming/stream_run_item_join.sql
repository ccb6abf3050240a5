SELECT DISTINCT seq, attempt_id, id AS video_id, fetched_at, device_id, run_id, source_name,
       failed_step IS NULL AS run_succeeded
FROM crawl_items JOIN crawl_runs USING (attempt_id)
WHERE fetched_at BETWEEN started_at AND finished_at
