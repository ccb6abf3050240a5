WITH readings AS (
    SELECT DISTINCT ON (id, fetched_at) * FROM crawl_items
    WHERE id IS NOT NULL AND play_count >= 0
    ORDER BY seq DESC
)
SELECT id AS video_id, fetched_at AS latest_at, play_count AS latest_plays,
       lead(fetched_at) OVER newest_first AS previous_at,
       lead(play_count) OVER newest_first AS previous_plays,
       (latest_plays - previous_plays) / (epoch(latest_at - previous_at) / 3600) AS plays_per_hour
FROM readings
WINDOW newest_first AS (PARTITION BY id ORDER BY fetched_at DESC)
QUALIFY row_number() OVER newest_first = 1
