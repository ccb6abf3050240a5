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
)
SELECT *, false AS is_new FROM config_log
UNION ALL
SELECT id_config, source_name, source_url, api_endpoint, file_path, file_pattern, date_format,
       schedule_time, true, true
FROM added
