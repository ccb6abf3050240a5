SELECT * FROM (
    SELECT 'control_log.id_config' AS foreign_key, id AS child_id, id_config AS missing_value
    FROM control_log ANTI JOIN config_log USING (id_config)
    UNION ALL SELECT 'dim_videos.author_id', video_id, author_id
    FROM dim_videos ANTI JOIN dim_authors USING (author_id)
    UNION ALL SELECT 'fact_videos.author_id', interaction_id, author_id
    FROM fact_videos ANTI JOIN dim_authors USING (author_id)
    UNION ALL SELECT 'fact_videos.video_id', interaction_id, video_id
    FROM fact_videos ANTI JOIN dim_videos USING (video_id)
    UNION ALL SELECT 'fact_videos.date_key', interaction_id, date_key
    FROM fact_videos ANTI JOIN dim_date USING (date_key)
)
WHERE missing_value IS NOT NULL
