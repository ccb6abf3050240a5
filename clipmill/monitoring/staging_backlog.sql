WITH pending AS (
    SELECT *, TRY_CAST(raw_json AS JSON) AS doc FROM staging_raw WHERE NOT processed
)
SELECT device_id, fetched_at::DATE AS fetch_day,
       count(*) AS pending_rows,
       sum(strlen(raw_json))::BIGINT AS pending_bytes,
       min(id) AS first_id,
       count(*) FILTER (WHERE (doc ->> '$.id') IS NULL) AS without_video,
       count(*) FILTER (WHERE coalesce(doc ->> '$.creator.id', doc ->> '$.authorMeta.id') IS NULL)
           AS without_creator
FROM pending
GROUP BY ALL
