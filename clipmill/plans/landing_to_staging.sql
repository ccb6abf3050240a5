WITH named AS (
    SELECT DISTINCT file_path, TRY_CAST(file_text AS JSON) AS doc,
           regexp_extract(file_path, '([^/]+)_run_(\d{8}T\d{6})Z\.json$', ['device', 'time']) AS n
    FROM landing_files
    WHERE ends_with(file_path, '.json')
), accepted AS (
    SELECT file_path, doc, n.device AS device_id,
           try_strptime(n.time, '%d%m%YT%H%M%S') AS fetched_at
    FROM named
    WHERE json_type(doc) = 'ARRAY' AND length(n.device) <= 128 AND fetched_at IS NOT NULL
), elements AS (
    SELECT * EXCLUDE (doc), unnest(doc -> '$[*]') AS item,
           generate_subscripts(doc -> '$[*]', 1)::INT - 1 AS pos
    FROM accepted
)
SELECT (SELECT coalesce(max(id), 0) FROM staging_raw)
           + row_number() OVER (ORDER BY fetched_at, file_path, pos) AS id,
       device_id, fetched_at, NULL::VARCHAR AS run_id, file_path, pos,
       item ->> '$.id' AS item_id, item::VARCHAR AS raw_json, false AS processed
FROM elements ANTI JOIN staging_raw USING (file_path)
WHERE json_type(item) = 'OBJECT'
