WITH numbered AS (
    SELECT *, count(*) FILTER (failed_step IS NULL) OVER (
               PARTITION BY device_id ORDER BY attempt_id DESC
           ) AS streak
    FROM crawl_runs
)
SELECT attempt_id, device_id, if(failed_step IS NULL, 'recovered', 'down') AS alert,
       finished_at AS alert_at,
       count(failed_step) OVER (PARTITION BY device_id, streak ORDER BY attempt_id) AS failures,
       failed_step
FROM numbered
QUALIFY if(failed_step IS NULL, failures >= 3, failures = 3)
