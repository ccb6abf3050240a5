WITH uses AS (
    SELECT DISTINCT seq, fetched_at, play_count, lower(unnest(hashtags).name) AS tag
    FROM crawl_items
), windowed AS (
    SELECT *, time_bucket(INTERVAL 6 HOUR, fetched_at) - to_hours(unnest([0, 6, 12, 18]))
                  AS window_start
    FROM uses
    WHERE tag != ''
)
SELECT window_start, tag, count(*) AS sightings, max(play_count) AS max_play_count
FROM windowed
GROUP BY ALL
