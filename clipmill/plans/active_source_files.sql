WITH files AS (
    SELECT DISTINCT file_path, modified_at, strlen(file_text) AS size,
           NOT EXISTS (SELECT 1 FROM staging_raw s WHERE s.file_path = f.file_path) AS waiting
    FROM landing_files f
), sources AS (
    SELECT *, regexp_escape(coalesce(file_pattern, '*.json'))
              .replace('\*', '.*').replace('\?', '.') AS pattern
    FROM config_log
    WHERE is_active
)
SELECT id_config, source_name,
       count(f.file_path) AS files,
       count(*) FILTER (waiting) AS waiting_files,
       coalesce(sum(size) FILTER (waiting), 0)::BIGINT AS waiting_bytes,
       min(modified_at) FILTER (waiting) AS oldest_waiting
FROM sources s
LEFT JOIN files f ON starts_with(f.file_path, s.file_path || '/')
                 AND regexp_full_match(split_part(f.file_path, '/', -1), pattern, 's')
GROUP BY ALL
