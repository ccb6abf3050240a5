WITH latest AS (
    SELECT DISTINCT ON (id) * FROM crawl_items WHERE id IS NOT NULL
    ORDER BY fetched_at DESC, seq DESC
), uses AS (
    SELECT *, music_meta.music_id,
           min(create_time) OVER (PARTITION BY music_meta.music_id) AS first_time
    FROM latest
    WHERE music_meta.music_id != ''
)
SELECT music_id,
       first(music_meta.music_name ORDER BY create_time NULLS LAST, id) AS music_name,
       count(*) AS videos, count(DISTINCT author_meta.id) AS authors,
       sum(greatest(play_count, 0))::BIGINT AS plays,
       first(id ORDER BY create_time NULLS LAST, id) AS first_video_id,
       first(author_meta.id ORDER BY create_time NULLS LAST, id) AS first_author_id,
       make_timestamp(min(create_time) * 1000000) AS first_used_at,
       count(*) FILTER (create_time - first_time < 604800) AS first_week_videos
FROM uses
GROUP BY music_id
