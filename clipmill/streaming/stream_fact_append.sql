WITH items AS (
    SELECT DISTINCT *,
           TRY_CAST(regexp_extract(id, '^[0-9]+$') AS BIGINT) AS video_id,
           TRY_CAST(regexp_extract(author_meta.id, '^[0-9]+$') AS BIGINT) AS author_id
    FROM crawl_items
)
SELECT seq AS interaction_id, video_id, author_id,
       strftime(fetched_at, '%Y%m%d')::BIGINT AS date_key,
       digg_count, share_count, play_count, comment_count, collect_count, fetched_at AS created_at,
       author_category, video_id IN (SELECT video_id FROM dim_videos) AS known_video
FROM items LEFT JOIN dim_authors USING (author_id)
WHERE video_id IS NOT NULL AND seq NOT IN (SELECT interaction_id FROM fact_videos)
