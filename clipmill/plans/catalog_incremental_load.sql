WITH items AS (
    SELECT DISTINCT seq, fetched_at, date_trunc('week', fetched_at)::DATE AS week,
           TRY_CAST(regexp_extract(id, '^[0-9]+$') AS BIGINT) AS video_id,
           TRY_CAST(regexp_extract(author_meta.id, '^[0-9]+$') AS BIGINT) AS author_id,
           length(author_meta.name) AS name_length, length(text_content) AS text_length, play_count
    FROM crawl_items
), weeks AS (
    SELECT week AS week_start, max(fetched_at)::DATE AS last_day FROM items GROUP BY week
), days AS (
    SELECT week_start,
           unnest(generate_series((SELECT min(fetched_at)::DATE FROM items), last_day,
                                  INTERVAL 1 DAY)) AS day
    FROM weeks
), versions (table_name, key, value, week, seq) AS (
    SELECT unnest(['authors', 'dim_authors']), author_id, name_length, week, seq FROM items
    UNION ALL SELECT unnest(['videos', 'dim_videos']), video_id, text_length, week, seq FROM items
    UNION ALL SELECT 'video_interactions', video_id, play_count, week, seq FROM items
    UNION ALL SELECT 'fact_videos', seq, play_count, week, seq FROM items
              WHERE video_id IS NOT NULL AND seq NOT IN (SELECT interaction_id FROM fact_videos)
    UNION ALL SELECT 'dim_date', strftime(day, '%Y%m%d')::BIGINT, 0, week_start, 0 FROM days
    UNION ALL SELECT 'dim_authors', author_id, length(author_name), NULL, 0 FROM dim_authors
    UNION ALL SELECT 'dim_videos', video_id, length(text_content), NULL, 0 FROM dim_videos
    UNION ALL SELECT 'dim_date', date_key, 0, NULL, 0 FROM dim_date
    UNION ALL SELECT 'fact_videos', interaction_id, play_count, NULL, 0 FROM fact_videos
), loaded AS (
    SELECT week_start, table_name, key, last(value ORDER BY week NULLS FIRST, seq) AS value
    FROM weeks JOIN versions ON week IS NULL OR week <= week_start
    GROUP BY ALL
), loads AS (
    SELECT week_start, unnest(['authors', 'videos', 'video_interactions', 'dim_authors',
                               'dim_videos', 'dim_date', 'fact_videos']) AS table_name
    FROM weeks
)
SELECT week_start, table_name, count(key) AS row_count,
       coalesce(sum(value) FILTER (key IS NOT NULL), 0)::BIGINT AS control_total
FROM loads LEFT JOIN loaded USING (week_start, table_name)
GROUP BY ALL
