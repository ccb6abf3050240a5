WITH both_sides AS (
    SELECT file_name, id, total_record FROM control_log WHERE status = 'SUCCESS'
    UNION ALL BY NAME
    SELECT split_part(file_path, '/', -1) AS file_name, processed FROM staging_raw
)
SELECT file_name,
       count(id) AS log_rows,
       last(total_record ORDER BY id NULLS FIRST)::BIGINT AS logged_records,
       count(*) - count(id) AS staged_rows,
       count(*) FILTER (NOT processed) AS pending_rows,
       CASE WHEN log_rows = 0 THEN 'not_logged'
            WHEN logged_records IS NULL THEN 'count_unknown'
            WHEN staged_rows = logged_records THEN 'ok'
            WHEN staged_rows = 0 THEN 'not_staged'
            WHEN staged_rows < logged_records THEN 'short'
            ELSE 'excess' END AS verdict
FROM both_sides
WHERE file_name IS NOT NULL
GROUP BY file_name
