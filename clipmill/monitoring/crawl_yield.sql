WITH sightings AS (
    SELECT *, lower(search_hashtag.name) AS search_tag,
           row_number() OVER (PARTITION BY id ORDER BY fetched_at, seq) = 1 AS is_new
    FROM (SELECT DISTINCT * FROM crawl_items WHERE id IS NOT NULL)
)
SELECT search_tag, fetched_at::DATE AS fetch_day,
       count(DISTINCT attempt_id) AS runs, count(*) AS sightings, count(DISTINCT id) AS videos,
       count(*) FILTER (is_new) AS new_videos, new_videos / count(*) AS new_share,
       count(*) FILTER (list_contains([lower(tag.name) FOR tag IN hashtags], search_tag))
           AS on_tag_sightings
FROM sightings
GROUP BY search_tag, fetch_day
