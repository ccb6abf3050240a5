WITH pending AS (
    SELECT id, raw_json, TRY_CAST(raw_json AS JSON) AS doc FROM staging_raw WHERE NOT processed
), fields AS (
    SELECT id, raw_json,
           doc ->> '$.id' AS video_id,
           doc ->> '$.creator.id' AS creator_id,
           doc ->> '$.creator.name' AS name,
           TRY_CAST(regexp_extract(doc ->> '$.creator.followers', '^[0-9]+') AS BIGINT)
               AS followers,
           doc ->> '$.title' AS title,
           doc ->> '$.description' AS description,
           try_strptime(
               regexp_extract(doc ->> '$.create_time', '^\d{4}-\d\d?-\d\d?T\d\d?:\d\d?:\d\d?'),
               '%Y-%m-%dT%H:%M:%S') AS created_at,
           TRY_CAST(regexp_extract(doc ->> '$.duration', '^[0-9]+') AS BIGINT) AS duration_seconds,
           nullif((doc -> '$.stats')::VARCHAR, 'null') AS stats
    FROM pending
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
           first(duration_seconds ORDER BY id NULLS FIRST) AS duration_seconds,
           last(stats ORDER BY id NULLS FIRST) AS stats,
           last(raw_json ORDER BY id NULLS FIRST) AS raw_json
    FROM (FROM videos UNION ALL BY NAME FROM fields)
    WHERE video_id IS NOT NULL
    GROUP BY video_id
)
SELECT * FROM merged_videos LEFT JOIN merged_creators USING (creator_id)
