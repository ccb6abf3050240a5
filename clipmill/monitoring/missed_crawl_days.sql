WITH runs AS (
    SELECT id_config, status, (extract_time + INTERVAL 7 HOUR)::DATE AS day FROM control_log
), due AS (
    SELECT id_config,
           unnest((SELECT generate_series(min(day), max(day), INTERVAL 1 DAY) FROM runs))::DATE
               AS missed_day
    FROM config_log
    WHERE is_active AND schedule_time = '0 8 * * *'
)
SELECT id_config, missed_day,
       count(*) FILTER (day = missed_day) AS attempts,
       max(day) FILTER (status = 'SUCCESS' AND day <= missed_day) AS last_success_day
FROM due LEFT JOIN runs USING (id_config)
GROUP BY id_config, missed_day
HAVING last_success_day IS DISTINCT FROM missed_day
