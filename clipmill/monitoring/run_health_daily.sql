WITH runs AS (
    SELECT *, extract_time::DATE AS run_day,
           count(*) OVER (PARTITION BY id_config, extract_time::DATE, status, file_name) AS alike
    FROM control_log
    WHERE extract_time IS NOT NULL
)
SELECT id_config, run_day, source_name,
       count(*) AS runs,
       count(*) FILTER (status = 'SUCCESS') AS successes,
       count(*) FILTER (status = 'FAILED') AS failures,
       successes / count(*) AS success_rate,
       coalesce(sum(total_record) FILTER (status = 'SUCCESS'), 0)::BIGINT AS records,
       count(*) FILTER (status = 'SUCCESS' AND total_record = 0) AS empty_runs,
       first(file_name ORDER BY alike DESC, file_name)
           FILTER (status = 'FAILED' AND file_name IS NOT NULL) AS top_failed_step
FROM runs LEFT JOIN config_log USING (id_config)
GROUP BY id_config, run_day, source_name
