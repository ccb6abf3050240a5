WITH gaps AS (
    SELECT *, finished_at - lag(finished_at) OVER in_order > INTERVAL 30 MINUTE AS starts_session
    FROM crawl_runs
    WINDOW in_order AS (PARTITION BY device_id ORDER BY finished_at)
), numbered AS (
    SELECT *, count(*) FILTER (starts_session) OVER (PARTITION BY device_id ORDER BY finished_at)
                  AS session
    FROM gaps
)
SELECT device_id, min(finished_at) AS session_start, max(finished_at) AS session_end,
       count(*) AS attempts, count(failed_step) AS failures
FROM numbered
GROUP BY device_id, session
