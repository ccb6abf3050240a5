WITH latest AS (
    SELECT DISTINCT ON (id) * FROM crawl_items WHERE id IS NOT NULL
    ORDER BY fetched_at DESC, seq DESC
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY text_language) AS all_videos FROM latest
), features AS (
    SELECT id, 'effect' AS feature_kind, unnest(effect_stickers).sticker_id AS feature FROM latest
    UNION
    SELECT id, 'subtitle', unnest(video_meta.subtitle_links).language FROM latest
)
SELECT text_language, feature_kind, feature, count(*) AS videos,
       count(*) / max(all_videos) AS video_share, sum(greatest(play_count, 0))::BIGINT AS plays
FROM counted JOIN features USING (id)
WHERE feature != ''
GROUP BY ALL
