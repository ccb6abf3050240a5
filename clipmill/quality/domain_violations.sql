WITH items AS (
    SELECT DISTINCT 'crawl_items' AS table_name, seq AS row_id,
           id IS NULL AS id_null,
           id IS NOT NULL AND TRY_CAST(regexp_extract(id, '^[0-9]+$') AS BIGINT) IS NULL
               AS id_not_bigint,
           author_meta.id IS NOT NULL
               AND TRY_CAST(regexp_extract(author_meta.id, '^[0-9]+$') AS BIGINT) IS NULL
               AS author_id_not_bigint,
           length(author_meta.name) > 255 AS name_too_long,
           strlen(text_content) > 65535 AS text_too_long,
           list_bool_or([n NOT BETWEEN -2147483648 AND 2147483647
                         FOR n IN [digg_count, share_count, comment_count, collect_count]])
               AS counter_not_int
    FROM crawl_items
), staged AS (
    SELECT 'staging_raw' AS table_name, id AS row_id,
           NOT json_valid(raw_json) AS invalid_json,
           length(device_id) > 128 OR length(run_id) > 255 OR length(file_path) > 1024
               AS lineage_too_long
    FROM staging_raw
), checks AS (
    UNPIVOT (FROM items UNION ALL BY NAME FROM staged)
    ON COLUMNS(* EXCLUDE (table_name, row_id)) INTO NAME reason VALUE broken
)
SELECT table_name, row_id, reason FROM checks WHERE broken
