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
), facts AS (
    SELECT row_number() OVER (ORDER BY fetched_at, file_path, pos) AS seq,
           strftime(fetched_at, '%Y%m%d')::BIGINT AS date_key,
           TRY_CAST(regexp_extract(item ->> '$.id', '^[0-9]+$') AS BIGINT) AS video_id,
           TRY_CAST(regexp_extract(item ->> '$.authorMeta.id', '^[0-9]+$') AS BIGINT) AS author_id,
           item ->> '$.authorMeta.name' AS name,
           TRY_CAST(regexp_extract(item -> '$.playCount', '^-?[0-9]+$') AS BIGINT) AS plays
    FROM elements
    WHERE video_id IS NOT NULL AND author_id IS NOT NULL
), authors AS (
    SELECT author_id, last(name ORDER BY seq) AS author_name FROM facts GROUP BY author_id
), video_days AS (
    SELECT date_key, author_id, video_id, count(*) AS snapshots, last(plays ORDER BY seq) AS plays
    FROM facts
    GROUP BY ALL
)
SELECT date_key, author_id, author_name, sum(snapshots)::BIGINT AS snapshots, count(*) AS videos,
       coalesce(sum(plays), 0)::BIGINT AS plays
FROM video_days JOIN authors USING (author_id)
GROUP BY ALL
