WITH latest AS (
    SELECT DISTINCT ON (id) * FROM crawl_items WHERE id IS NOT NULL
    ORDER BY fetched_at DESC, seq DESC
), kept AS (
    SELECT *, author_meta.id AS author_id, is_ad IS TRUE OR is_sponsored IS TRUE AS paid
    FROM latest
    WHERE author_meta.id IS NOT NULL AND play_count > 0 AND digg_count >= 0
)
SELECT author_id,
       count(*) FILTER (paid) AS paid_videos, count(*) FILTER (NOT paid) AS organic_videos,
       avg(play_count) FILTER (paid) AS paid_mean_plays,
       avg(play_count) FILTER (NOT paid) AS organic_mean_plays,
       sum(digg_count) FILTER (paid) / sum(play_count) FILTER (paid) AS paid_like_rate,
       sum(digg_count) FILTER (NOT paid) / sum(play_count) FILTER (NOT paid) AS organic_like_rate
FROM kept
GROUP BY author_id
HAVING paid_videos > 0
