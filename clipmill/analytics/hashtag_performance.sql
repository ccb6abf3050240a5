WITH latest AS (
    SELECT DISTINCT ON (id) * FROM crawl_items WHERE id IS NOT NULL
    ORDER BY fetched_at DESC, seq DESC
), uses AS (
    SELECT *, unnest(list_distinct([lower(h.name) FOR h IN hashtags IF h.name != ''])) AS tag
    FROM latest
)
SELECT tag, count(*) AS videos, count(DISTINCT author_meta.id) AS authors,
       coalesce(sum(play_count) FILTER (play_count >= 0), 0)::BIGINT AS plays,
       coalesce(sum(digg_count) FILTER (digg_count >= 0), 0)::BIGINT AS likes,
       median(play_count) FILTER (play_count >= 0) AS median_plays,
       first(id ORDER BY play_count DESC, id) FILTER (play_count >= 0) AS top_video_id
FROM uses
GROUP BY tag
