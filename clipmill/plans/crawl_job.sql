WITH known AS (
    SELECT *, [strip_accents(lower(source_name)), strip_accents(lower(source_url))] AS source
    FROM config_log
), offered AS (
    SELECT *, [strip_accents(lower(source_name)), strip_accents(lower(source_url))] AS source
    FROM crawl_runs
    WHERE failed_step IS NULL OR failed_step NOT IN ('Init', 'Connect Database')
), first_offers AS (
    SELECT * FROM offered ANTI JOIN known USING (source)
    QUALIFY row_number() OVER (PARTITION BY source ORDER BY attempt_id) = 1
), added AS (
    SELECT *, (SELECT coalesce(max(id_config), 0) FROM config_log)
              + row_number() OVER (ORDER BY attempt_id) AS id_config
    FROM first_offers
), ids AS (
    SELECT attempt_id, min(id_config) AS id_config
    FROM offered
    JOIN (SELECT source, id_config FROM known UNION ALL SELECT source, id_config FROM added)
    USING (source)
    GROUP BY attempt_id
)
SELECT attempt_id, id_config,
       if(failed_step IS NULL, 'SUCCESS', 'FAILED') AS status,
       coalesce(failed_step, device_id || strftime(finished_at, '_run_%d%m%YT%H%M%SZ.json'))
           AS file_name,
       finished_at AS extract_time,
       (SELECT count(DISTINCT seq) FROM crawl_items i
        WHERE i.attempt_id = r.attempt_id AND failed_step IS NULL) AS total_record,
       if(failed_step IS NULL, NULL, error_text) AS error_message,
       '[' || status || '] Crawler Report - ' || device_id AS subject
FROM crawl_runs r LEFT JOIN ids USING (attempt_id)
