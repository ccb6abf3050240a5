WITH pending AS (
    SELECT id, TRY_CAST(raw_json AS JSON) AS doc FROM staging_raw WHERE NOT processed
), fields AS (
    SELECT coalesce(doc ->> '$.creator.id', doc ->> '$.authorMeta.id') AS creator_id,
           coalesce(doc ->> '$.creator.name', doc ->> '$.authorMeta.name') AS name,
           TRY_CAST(regexp_extract(
               coalesce(doc ->> '$.creator.followers', doc ->> '$.authorMeta.fans'), '^[0-9]+')
               AS BIGINT) AS followers,
           coalesce(nullif((doc -> '$.creator')::VARCHAR, 'null'),
                    nullif((doc -> '$.authorMeta')::VARCHAR, 'null')) AS extra,
           id AS last_staging_id
    FROM pending
)
SELECT DISTINCT ON (creator_id) *
FROM (FROM creators UNION ALL BY NAME FROM fields)
WHERE creator_id IS NOT NULL
ORDER BY last_staging_id DESC NULLS LAST
