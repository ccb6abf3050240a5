WITH closes AS (
    SELECT DISTINCT ON (video_id, snapshot_day) *, created_at::DATE AS snapshot_day
    FROM fact_videos
    WHERE video_id IS NOT NULL AND created_at IS NOT NULL AND play_count >= 0
    ORDER BY created_at DESC, interaction_id DESC
), gains AS (
    SELECT *, play_count - lag(play_count) OVER days AS play_gain,
           play_gain / (snapshot_day - lag(snapshot_day) OVER days) AS plays_per_day
    FROM closes
    WINDOW days AS (PARTITION BY video_id ORDER BY snapshot_day)
)
SELECT snapshot_day,
       (row_number() OVER (PARTITION BY snapshot_day ORDER BY plays_per_day DESC, video_id))::INT
           AS trend_rank,
       video_id, author_id, author_name, play_gain, plays_per_day
FROM gains LEFT JOIN dim_authors USING (author_id)
WHERE plays_per_day > 0
QUALIFY trend_rank <= 10
