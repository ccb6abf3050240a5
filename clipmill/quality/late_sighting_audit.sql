WITH sightings AS (
    SELECT *, max(fetched_at) OVER (
               PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS newest
    FROM (SELECT DISTINCT id, seq, fetched_at, play_count FROM crawl_items WHERE id IS NOT NULL)
)
SELECT id AS video_id, count(*) AS sightings,
       count(*) FILTER (newest > fetched_at) AS late_rows,
       max(date_sub('second', fetched_at, newest)) AS max_lateness_seconds,
       last(coalesce(newest > fetched_at, false) ORDER BY seq) AS is_stale,
       last(play_count ORDER BY seq) AS kept_play_count,
       last(play_count ORDER BY fetched_at, seq) AS newest_play_count
FROM sightings
GROUP BY id
HAVING late_rows > 0
