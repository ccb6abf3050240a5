WITH offers AS (
    SELECT id, processed AS flag,
           (TRY_CAST(raw_json AS JSON) ->> '$.id') IS NOT NULL AS video,
           (TRY_CAST(raw_json AS JSON) ->> '$.creator.id') IS NOT NULL AS creator,
           (SELECT (min(id) + max(id)) // 2 FROM staging_raw WHERE NOT processed) AS middle
    FROM staging_raw
)
SELECT id,
       if(flag IS NULL, NULL, true) AS processed,
       CASE WHEN flag THEN 'earlier'
            WHEN flag IS NULL THEN 'unflagged'
            WHEN video AND creator THEN 'both'
            WHEN video THEN 'video'
            WHEN creator THEN 'creator'
            ELSE 'rejected' END AS outcome,
       if(NOT flag, if(id <= middle, 1, 2), NULL)::BIGINT AS batch_no
FROM offers
