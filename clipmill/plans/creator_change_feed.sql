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
), steps AS (
    SELECT staging_id, creator_id,
           if(row_number() OVER in_order = 1, 'insert', 'update') AS change_kind,
           lag(name) OVER in_order AS old_name, name AS new_name,
           lag(followers) OVER in_order AS old_followers, followers AS new_followers
    FROM (FROM creators UNION ALL BY NAME FROM offered)
    WINDOW in_order AS (PARTITION BY creator_id ORDER BY staging_id NULLS FIRST)
)
SELECT * FROM steps
WHERE staging_id IS NOT NULL
  AND (change_kind = 'insert'
       OR old_name IS DISTINCT FROM new_name
       OR old_followers IS DISTINCT FROM new_followers)
