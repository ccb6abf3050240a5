WITH latest AS (
    SELECT DISTINCT ON (id) * FROM crawl_items WHERE id IS NOT NULL
    ORDER BY fetched_at DESC, seq DESC
), uses AS (
    SELECT *, unnest(list_distinct([lower(h.name) FOR h IN hashtags IF h.name != ''])) AS tag
    FROM latest
), counted AS (
    SELECT id, tag, count(*) OVER (PARTITION BY tag) AS videos FROM uses
)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS videos_both,
       a.videos AS videos_a, b.videos AS videos_b,
       count(*) * (SELECT count(*) FROM latest) / (a.videos * b.videos) AS lift
FROM counted a JOIN counted b ON a.id = b.id AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.videos, b.videos
HAVING count(*) >= 2
