SELECT 'metadata' AS layer, 'config_log' AS table_name, 9 AS column_count, count(*) AS row_count
FROM config_log
UNION ALL SELECT 'metadata', 'control_log', 9, count(*) FROM control_log
UNION ALL SELECT 'staging', 'staging_raw', 7, count(*) FROM staging_raw
UNION ALL SELECT 'warehouse', 'dim_authors', 4, count(*) FROM dim_authors
UNION ALL SELECT 'warehouse', 'dim_videos', 7, count(*) FROM dim_videos
UNION ALL SELECT 'warehouse', 'dim_date', 3, count(*) FROM dim_date
UNION ALL SELECT 'warehouse', 'fact_videos', 10, count(*) FROM fact_videos
UNION ALL SELECT 'dwh', 'creators', 4, count(*) FROM creators
UNION ALL SELECT 'dwh', 'videos', 8, count(*) FROM videos
UNION ALL SELECT 'entities', 'authors', 3, 0
UNION ALL SELECT 'entities', 'videos', 6, 0
UNION ALL SELECT 'entities', 'video_interactions', 7, 0
