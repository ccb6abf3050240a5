WITH accounts AS (
    SELECT author_meta.id AS account FROM crawl_items
    WHERE author_meta.id != ''
    GROUP BY ALL
    HAVING last(author_meta.private_account ORDER BY fetched_at, seq)
), documents AS (
    SELECT id, TRY_CAST(raw_json AS JSON) AS doc FROM staging_raw
), names (table_name, row_id, account, other_account, video) AS (
    SELECT 'staging_raw', id::VARCHAR, doc ->> '$.creator.id', doc ->> '$.authorMeta.id',
           doc ->> '$.id'
    FROM documents
    UNION ALL SELECT 'creators', creator_id, creator_id, NULL, NULL FROM creators
    UNION ALL SELECT 'videos', video_id, creator_id, NULL, video_id FROM videos
    UNION ALL SELECT 'dim_authors', author_id, author_id, NULL, NULL FROM dim_authors
    UNION ALL SELECT 'dim_videos', video_id, author_id, NULL, video_id FROM dim_videos
    UNION ALL SELECT 'fact_videos', interaction_id, author_id, NULL, video_id FROM fact_videos
), flagged AS (
    SELECT *, account IN (FROM accounts) OR other_account IN (FROM accounts) AS is_private
    FROM names
)
SELECT table_name, row_id,
       CASE WHEN is_private THEN 'account'
            WHEN video != '' AND bool_or(is_private) OVER (PARTITION BY video) THEN 'video'
       END AS reason,
       reason IS NULL AS stored
FROM flagged
