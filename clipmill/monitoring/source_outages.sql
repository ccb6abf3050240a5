WITH runs AS (
    SELECT *, count(*) FILTER (status = 'SUCCESS') OVER in_order AS successes,
           lead(extract_time) OVER in_order AS next_time
    FROM control_log
    WHERE id_config IS NOT NULL AND extract_time IS NOT NULL AND status IN ('SUCCESS', 'FAILED')
    WINDOW in_order AS (PARTITION BY id_config ORDER BY extract_time, id)
)
SELECT first(id ORDER BY extract_time, id) AS first_log_id, id_config,
       first(file_name ORDER BY extract_time, id) AS first_step,
       min(extract_time) AS started_at, max(extract_time) AS last_failed_at, count(*) AS failures,
       last(next_time ORDER BY extract_time, id) AS recovered_at,
       date_sub('second', started_at, recovered_at) AS downtime_seconds
FROM runs
WHERE status = 'FAILED'
GROUP BY id_config, successes
