WITH pending AS (
    SELECT id, raw_json, TRY_CAST(raw_json AS JSON) AS doc FROM staging_raw WHERE NOT processed
), offered AS (
    SELECT id AS staging_id,
           doc ->> '$.creator.id' AS creator_id,
           doc ->> '$.creator.name' AS name,
           TRY_CAST(regexp_extract(doc ->> '$.creator.followers', '^[0-9]+') AS BIGINT)
               AS followers,
           (doc -> '$.creator')::VARCHAR AS extra
    FROM pending
    WHERE creator_id IS NOT NULL
)
SELECT DISTINCT ON (creator_id) creator_id, name, followers, extra, staging_id AS last_staging_id
FROM (FROM creators UNION ALL BY NAME FROM offered)
ORDER BY staging_id DESC NULLS LAST
