WITH closes AS (
    SELECT DISTINCT ON (video_id, snapshot_day) *, created_at::DATE AS snapshot_day
    FROM fact_videos
    WHERE video_id IS NOT NULL AND created_at IS NOT NULL AND play_count >= 0
    ORDER BY created_at DESC, interaction_id DESC
)
SELECT video_id, snapshot_day, play_count,
       (snapshot_day - lag(snapshot_day) OVER days)::INT AS gap_days,
       play_count - lag(play_count) OVER days AS play_gain,
       if(digg_count >= 0 AND lag(digg_count) OVER days >= 0,
          digg_count - lag(digg_count) OVER days, NULL) AS like_gain,
       play_gain / gap_days AS plays_per_day
FROM closes
WINDOW days AS (PARTITION BY video_id ORDER BY snapshot_day)
