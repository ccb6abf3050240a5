WITH named AS (
    SELECT attempt_id,
           file_path || '/' || device_id || strftime(finished_at, '_run_%d%m%YT%H%M%SZ.json')
               AS file_path
    FROM crawl_runs
    WHERE failed_step IS NULL
)
SELECT attempt_id, file_path,
       max(attempt_id) OVER (PARTITION BY file_path) AS kept_attempt_id,
       (SELECT count(DISTINCT seq) FROM crawl_items i WHERE i.attempt_id = named.attempt_id)
           AS lost_items
FROM named
QUALIFY attempt_id < kept_attempt_id
