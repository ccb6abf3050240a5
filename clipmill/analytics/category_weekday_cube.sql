WITH closes AS (
    SELECT DISTINCT ON (video_id, snapshot_day) *, created_at::DATE AS snapshot_day
    FROM fact_videos
    WHERE video_id IS NOT NULL AND created_at IS NOT NULL AND play_count >= 0
    ORDER BY created_at DESC, interaction_id DESC
), gains AS (
    SELECT *, coalesce(play_count - lag(play_count) OVER days, 0) AS gain
    FROM closes
    WINDOW days AS (PARTITION BY video_id ORDER BY snapshot_day)
)
SELECT ['both', 'category', 'weekday', 'total'][grouping(author_category, day_name) + 1] AS grain,
       author_category, day_name, count(*) AS closes, count(DISTINCT video_id) AS videos,
       count(DISTINCT author_id) AS authors, sum(gain)::BIGINT AS play_gain
FROM gains LEFT JOIN dim_authors USING (author_id) LEFT JOIN dim_date USING (date_key)
GROUP BY CUBE (author_category, day_name)
HAVING count(*) > 0
