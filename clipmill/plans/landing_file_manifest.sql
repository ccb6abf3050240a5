WITH files AS (
    SELECT DISTINCT file_path, TRY_CAST(file_text AS JSON) AS doc,
           regexp_extract(file_path, '([^/]+)_run_(\d{8}T\d{6})Z\.json$', ['device', 'time']) AS n,
           try_strptime(n['time'], '%d%m%YT%H%M%S') AS named_at
    FROM landing_files
    WHERE ends_with(file_path, '.json')
)
SELECT file_path,
       split_part(file_path, '/', -1) AS file_name,
       if(json_type(doc) = 'ARRAY', 'SUCCESS', 'FAILED') AS status,
       coalesce(json_array_length(doc), 0)::BIGINT AS total_record,
       if(named_at IS NULL, NULL, n.device) AS device_id,
       named_at,
       named_at - INTERVAL 7 HOUR AS fetched_at_utc
FROM files
