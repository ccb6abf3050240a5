SELECT min(id) AS id, file_path, count(*) AS copies, max(id) AS last_id,
       bool_or(processed) AS processed
FROM staging_raw
GROUP BY device_id, fetched_at, file_path, raw_json
