WITH rebuilt AS (
    SELECT DISTINCT seq, strftime(fetched_at, '%Y%m%d')::BIGINT AS date_key,
           TRY_CAST(regexp_extract(id, '^[0-9]+$') AS BIGINT) AS video_id, play_count
    FROM crawl_items
    WHERE video_id IS NOT NULL
), facts AS (
    SELECT date_key, video_id, play_count, true AS replaced FROM rebuilt
    UNION ALL
    SELECT date_key, video_id, play_count, false FROM fact_videos ANTI JOIN rebuilt USING (date_key)
)
SELECT date_key, replaced,
       (SELECT count(*) FROM fact_videos stored
        WHERE stored.date_key IS NOT DISTINCT FROM facts.date_key) AS rows_before,
       count(*) AS rows_after, count(DISTINCT video_id) AS videos, max(play_count) AS max_play_count
FROM facts
GROUP BY date_key, replaced
