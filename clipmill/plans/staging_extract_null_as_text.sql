WITH pending AS (
    SELECT id, raw_json, TRY_CAST(raw_json AS JSON) AS doc FROM staging_raw WHERE NOT processed
)
SELECT id AS staging_id,
       coalesce(doc ->> '$.id', (doc -> '$.id')::VARCHAR) AS video_id,
       coalesce(doc ->> '$.creator.id', (doc -> '$.creator.id')::VARCHAR) AS creator_id,
       coalesce(doc ->> '$.creator.name', (doc -> '$.creator.name')::VARCHAR) AS creator_name,
       TRY_CAST(regexp_extract(doc ->> '$.creator.followers', '^[0-9]+') AS BIGINT) AS followers,
       coalesce(doc ->> '$.title', (doc -> '$.title')::VARCHAR) AS title,
       coalesce(doc ->> '$.description', (doc -> '$.description')::VARCHAR) AS description,
       try_strptime(
           regexp_extract(doc ->> '$.create_time', '^\d{4}-\d\d?-\d\d?T\d\d?:\d\d?:\d\d?'),
           '%Y-%m-%dT%H:%M:%S') AS created_at,
       TRY_CAST(regexp_extract(doc ->> '$.duration', '^[0-9]+') AS BIGINT) AS duration_seconds,
       (doc -> '$.creator')::VARCHAR AS extra,
       (doc -> '$.stats')::VARCHAR AS stats
FROM pending
WHERE video_id IS NOT NULL OR creator_id IS NOT NULL
