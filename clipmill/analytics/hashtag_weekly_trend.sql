WITH sightings AS (
    SELECT id, hashtags, date_trunc('week', fetched_at)::DATE AS week_start
    FROM crawl_items
    WHERE id IS NOT NULL
), weeks AS (
    SELECT week_start, count(DISTINCT id) AS all_videos FROM sightings GROUP BY week_start
), counts AS (
    SELECT tag, week_start, count(DISTINCT id) AS videos
    FROM (SELECT *, lower(unnest(hashtags).name) AS tag FROM sightings)
    WHERE tag != ''
    GROUP BY tag, week_start
)
SELECT c.tag, c.week_start, c.videos, c.videos / all_videos AS video_share,
       coalesce(p.videos, 0) AS previous_videos, (c.videos - p.videos) / p.videos AS growth,
       c.week_start = min(c.week_start) OVER (PARTITION BY c.tag) AS is_first_week
FROM counts c
JOIN weeks w ON w.week_start = c.week_start
LEFT JOIN counts p ON p.tag = c.tag AND p.week_start = c.week_start - 7
