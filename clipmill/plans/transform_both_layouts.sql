WITH pending AS (
    SELECT id, raw_json, TRY_CAST(raw_json AS JSON) AS doc FROM staging_raw WHERE NOT processed
), texts AS (
    SELECT id,
           doc ->> '$.id' AS video_id,
           coalesce(doc ->> '$.creator.id', doc ->> '$.authorMeta.id') AS creator_id,
           coalesce(doc ->> '$.creator.name', doc ->> '$.authorMeta.name') AS name,
           coalesce(doc ->> '$.creator.followers', doc ->> '$.authorMeta.fans') AS fans,
           doc ->> '$.title' AS title,
           coalesce(doc ->> '$.description', doc ->> '$.text') AS description,
           coalesce(doc ->> '$.create_time', doc ->> '$.createTimeISO') AS created,
           coalesce(doc ->> '$.duration', doc ->> '$.videoMeta.duration') AS duration
    FROM pending
), fields AS (
    SELECT *,
           TRY_CAST(regexp_extract(fans, '^[0-9]+') AS BIGINT) AS followers,
           TRY_CAST(regexp_extract(duration, '^[0-9]+') AS BIGINT) AS duration_seconds,
           try_strptime(
               regexp_extract(created, '^\d{4}-\d\d?-\d\d?T\d\d?:\d\d?:\d\d?'),
               '%Y-%m-%dT%H:%M:%S') AS created_at
    FROM texts
), merged_creators AS (
    SELECT creator_id, last(name ORDER BY id NULLS FIRST) AS creator_name,
           last(followers ORDER BY id NULLS FIRST) AS followers
    FROM (FROM creators UNION ALL BY NAME FROM fields)
    GROUP BY creator_id
), merged_videos AS (
    SELECT video_id,
           first(creator_id ORDER BY id NULLS FIRST) AS creator_id,
           last(title ORDER BY id NULLS FIRST) AS title,
           last(description ORDER BY id NULLS FIRST) AS description,
           first(created_at ORDER BY id NULLS FIRST) AS created_at,
           first(duration_seconds ORDER BY id NULLS FIRST) AS duration_seconds
    FROM (FROM videos UNION ALL BY NAME FROM fields)
    WHERE video_id IS NOT NULL
    GROUP BY video_id
)
SELECT * FROM merged_videos LEFT JOIN merged_creators USING (creator_id)
