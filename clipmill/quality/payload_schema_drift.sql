WITH objects AS (
    SELECT id AS staging_id, fetched_at, TRY_CAST(raw_json AS JSON) AS doc
    FROM staging_raw
    WHERE json_type(doc) = 'OBJECT'
), found AS (
    SELECT regexp_replace(fullkey, '\[\d+\]', '[]', 'g') AS json_path,
           CASE WHEN type = 'VARCHAR' THEN 'string'
                WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(type) END AS json_type,
           count(DISTINCT staging_id) AS document_count,
           min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
    FROM objects, json_tree(doc)
    WHERE fullkey != '$'
    GROUP BY ALL
)
SELECT *, count(*) FILTER (json_type != 'null') OVER (PARTITION BY json_path) > 1 AS mixed
FROM found
