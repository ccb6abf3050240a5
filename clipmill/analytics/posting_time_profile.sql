WITH latest AS (
    SELECT DISTINCT ON (video_id) *
    FROM fact_videos
    WHERE video_id IS NOT NULL AND created_at IS NOT NULL AND play_count >= 0
    ORDER BY created_at DESC, interaction_id DESC
)
SELECT isodow(create_time + INTERVAL 7 HOUR)::INT AS post_weekday,
       hour(create_time + INTERVAL 7 HOUR)::INT AS post_hour,
       CASE WHEN duration BETWEEN 1 AND 15 THEN 'short'
            WHEN duration BETWEEN 16 AND 60 THEN 'medium'
            WHEN duration > 60 THEN 'long'
            ELSE 'unknown' END AS length_band,
       count(*) AS videos, avg(play_count) AS mean_plays, median(play_count) AS median_plays
FROM latest JOIN dim_videos USING (video_id)
WHERE create_time IS NOT NULL
GROUP BY ALL
