WITH items AS (
    SELECT DISTINCT *,
           TRY_CAST(regexp_extract(id, '^[0-9]+$') AS BIGINT) AS video_id,
           TRY_CAST(regexp_extract(author_meta.id, '^[0-9]+$') AS BIGINT) AS author_id
    FROM crawl_items
), facts AS (
    SELECT interaction_id, video_id, author_id, date_key,
           digg_count, share_count, play_count, comment_count, collect_count, created_at
    FROM fact_videos
    UNION ALL
    SELECT seq, video_id, author_id, strftime(fetched_at, '%Y%m%d')::BIGINT,
           digg_count, share_count, play_count, comment_count, collect_count, fetched_at
    FROM items
    WHERE video_id IS NOT NULL AND seq NOT IN (SELECT interaction_id FROM fact_videos)
), authors AS (
    SELECT author_id, last(author_name ORDER BY seq NULLS FIRST) AS author_name,
           max(author_category) AS author_category
    FROM (FROM dim_authors
          UNION ALL BY NAME SELECT seq, author_id, author_meta.name AS author_name FROM items)
    GROUP BY author_id
), durations AS (
    SELECT video_id, first(duration ORDER BY seq NULLS FIRST) AS duration
    FROM (FROM dim_videos UNION ALL BY NAME SELECT seq, video_id, video_meta.duration FROM items)
    GROUP BY video_id
), days AS (
    SELECT unnest(generate_series(min(fetched_at)::DATE, max(fetched_at)::DATE, INTERVAL 1 DAY))
               AS day
    FROM items
), calendar AS (
    SELECT date_key, day_name FROM dim_date
    UNION ALL
    SELECT strftime(day, '%Y%m%d')::BIGINT AS new_key, dayname(day) FROM days
    WHERE new_key NOT IN (SELECT date_key FROM dim_date)
)
SELECT * FROM facts
LEFT JOIN authors USING (author_id)
LEFT JOIN durations USING (video_id)
LEFT JOIN calendar USING (date_key)
