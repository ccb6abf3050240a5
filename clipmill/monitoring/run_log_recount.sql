WITH staged AS (
    SELECT split_part(file_path, '/', -1) AS file_name, count(*) AS n FROM staging_raw GROUP BY ALL
), checked AS (
    SELECT *, coalesce(status = 'SUCCESS' AND n > 0 AND n IS DISTINCT FROM total_record, false)
                  AS changed
    FROM control_log LEFT JOIN staged USING (file_name)
)
SELECT id, if(changed, n, total_record) AS total_record, created_at,
       if(changed, TIMESTAMP '2026-01-01', update_at) AS update_at, changed
FROM checked
