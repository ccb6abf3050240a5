WITH applied AS (
    SELECT 1 AS run, id, TRY_CAST(raw_json AS JSON) AS doc FROM staging_raw WHERE NOT processed
    UNION ALL
    SELECT 2, id, TRY_CAST(raw_json AS JSON) FROM staging_raw
    WHERE fetched_at::DATE BETWEEN '2025-11-17' AND '2025-11-30'
), fields AS (
    SELECT run, id, doc ->> '$.id' AS video_id,
           coalesce(doc ->> '$.creator.id', doc ->> '$.authorMeta.id') AS creator_id,
           coalesce(doc ->> '$.creator.name', doc ->> '$.authorMeta.name') AS name,
           coalesce(doc ->> '$.description', doc ->> '$.text') AS description
    FROM applied
), merged_creators AS (
    SELECT creator_id, last(name ORDER BY run NULLS FIRST, id) AS creator_name
    FROM (FROM creators UNION ALL BY NAME FROM fields)
    GROUP BY creator_id
), merged_videos AS (
    SELECT video_id,
           first(creator_id ORDER BY run NULLS FIRST, id) AS creator_id,
           last(description ORDER BY run NULLS FIRST, id) AS description,
           last(id ORDER BY run NULLS FIRST, id) AS last_staging_id,
           max(run) AS last_run
    FROM (FROM videos UNION ALL BY NAME FROM fields)
    WHERE video_id IS NOT NULL
    GROUP BY video_id
)
SELECT video_id, creator_id, description, creator_name, last_staging_id, last_run
FROM merged_videos LEFT JOIN merged_creators USING (creator_id)
