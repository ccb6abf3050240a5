WITH named AS (
    SELECT DISTINCT file_path, TRY_CAST(file_text AS JSON) AS doc,
           regexp_extract(file_path, '([^/]+)_run_(\d{8}T\d{6})Z\.json$', ['device', 'time']) AS n
    FROM landing_files ANTI JOIN staging_raw USING (file_path)
), elements AS (
    SELECT file_path, try_strptime(n.time, '%d%m%YT%H%M%S') AS fetched_at,
           unnest(doc -> '$[*]') AS item, generate_subscripts(doc -> '$[*]', 1) AS pos
    FROM named
    WHERE json_type(doc) = 'ARRAY' AND length(n.device) <= 128 AND fetched_at IS NOT NULL
), staged AS (
    SELECT id, file_path, processed, TRY_CAST(raw_json AS JSON) AS doc FROM staging_raw
    UNION ALL
    SELECT (SELECT coalesce(max(id), 0) FROM staging_raw)
               + row_number() OVER (ORDER BY fetched_at, file_path, pos),
           file_path, false, item
    FROM elements
    WHERE json_type(item) = 'OBJECT'
), fields AS (
    SELECT id, file_path, processed, doc ->> '$.id' AS video_id,
           coalesce(doc ->> '$.creator.id', doc ->> '$.authorMeta.id') AS creator_id,
           coalesce(doc ->> '$.creator.name', doc ->> '$.authorMeta.name') AS name,
           coalesce(doc ->> '$.description', doc ->> '$.text') AS description
    FROM staged
), merged_creators AS (
    SELECT creator_id, last(name ORDER BY id NULLS FIRST) AS creator_name
    FROM (FROM creators UNION ALL BY NAME FROM fields WHERE NOT processed)
    GROUP BY creator_id
), merged_videos AS (
    SELECT video_id, last(description ORDER BY id NULLS FIRST) AS description
    FROM (FROM videos UNION ALL BY NAME FROM fields WHERE NOT processed)
    GROUP BY video_id
)
SELECT id, file_path, if(processed IS NULL, NULL, true) AS processed, video_id, creator_id,
       merged_videos.description, creator_name
FROM fields LEFT JOIN merged_videos USING (video_id) LEFT JOIN merged_creators USING (creator_id)
