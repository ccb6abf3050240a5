WITH items AS (
    SELECT seq,
           TRY_CAST(regexp_extract(id, '^[0-9]+$') AS BIGINT) AS video_id,
           TRY_CAST(regexp_extract(author_meta.id, '^[0-9]+$') AS BIGINT) AS author_id
    FROM crawl_items
), held (key_name, key_value, incoming) AS (
    SELECT 'fact_videos.interaction_id', seq, true FROM items
    UNION ALL SELECT 'fact_videos.interaction_id', interaction_id, false FROM fact_videos
    UNION ALL SELECT 'dim_videos.video_id', video_id, true FROM items
    UNION ALL SELECT 'dim_videos.video_id', video_id, false FROM dim_videos
    UNION ALL SELECT 'dim_authors.author_id', author_id, true FROM items
    UNION ALL SELECT 'dim_authors.author_id', author_id, false FROM dim_authors
    UNION ALL SELECT 'video_interactions.video_id', video_id, true FROM items
              WHERE video_id IS NOT NULL
)
SELECT key_name, key_value, if(key_value IS NULL, 'null_key', 'duplicate') AS problem,
       count(*) FILTER (incoming) AS incoming_rows, count(*) FILTER (NOT incoming) AS stored_rows
FROM held
GROUP BY key_name, key_value
HAVING key_value IS NULL OR count(*) > 1
