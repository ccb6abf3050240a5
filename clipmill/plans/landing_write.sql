WITH files AS (
    SELECT file_path || '/' || device_id || strftime(finished_at, '_run_%d%m%YT%H%M%SZ.json')
               AS landing_path,
           max(attempt_id) AS attempt_id
    FROM crawl_runs
    WHERE failed_step IS NULL
    GROUP BY ALL
)
SELECT landing_path,
       count(seq) AS total_record,
       first(id ORDER BY pos, seq) AS first_video_id,
       last(id ORDER BY pos, seq) AS last_video_id,
       coalesce(sum(length(text_content)), 0)::BIGINT AS caption_chars,
       coalesce(sum(play_count), 0)::BIGINT AS plays
FROM files LEFT JOIN (SELECT DISTINCT * FROM crawl_items) USING (attempt_id)
GROUP BY landing_path
