WITH files AS (
    SELECT DISTINCT file_path, TRY_CAST(file_text AS JSON) AS doc,
           regexp_extract(file_path, '([^/]+)_run_(\d{8}T\d{6})Z\.json$', ['device', 'time']) AS n
    FROM landing_files
), rules AS (
    SELECT *, regexp_escape(coalesce(file_pattern, '*.json'))
              .replace('\*', '.*').replace('\?', '.') AS pattern
    FROM config_log
    WHERE is_active
), claims AS (
    SELECT f.file_path, count(id_config) AS sources, min(id_config) AS id_config
    FROM files f
    LEFT JOIN rules r ON starts_with(f.file_path, r.file_path || '/')
                     AND regexp_full_match(split_part(f.file_path, '/', -1), pattern, 's')
    GROUP BY ALL
), earlier AS (
    SELECT file_path, count(*) AS earlier_rows FROM staging_raw GROUP BY ALL
), judged AS (
    SELECT *, CASE WHEN sources = 0 THEN 'unclaimed'
                   WHEN earlier_rows > 0 THEN 'known'
                   WHEN json_type(doc) = 'ARRAY' AND length(n.device) <= 128
                        AND try_strptime(n.time, '%d%m%YT%H%M%S') IS NOT NULL THEN 'staged'
                   ELSE 'quarantined' END AS status,
           len([kind FOR kind IN json_type(doc, '$[*]') IF kind = 'OBJECT']) AS objects
    FROM files JOIN claims USING (file_path) LEFT JOIN earlier USING (file_path)
)
SELECT file_path, sources, id_config, status,
       if(status = 'staged', objects, 0) AS appended_rows,
       appended_rows + coalesce(earlier_rows, 0) AS stored_rows
FROM judged
