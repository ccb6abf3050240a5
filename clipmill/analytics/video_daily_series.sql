WITH closes AS (
    SELECT DISTINCT ON (video_id, snapshot_day) *, created_at::DATE AS snapshot_day
    FROM fact_videos
    WHERE video_id IS NOT NULL AND created_at IS NOT NULL AND play_count >= 0
    ORDER BY created_at DESC, interaction_id DESC
), days AS (
    SELECT video_id,
           unnest(generate_series(min(snapshot_day), max(snapshot_day), INTERVAL 1 DAY))::DATE
               AS series_day
    FROM closes
    GROUP BY video_id
)
SELECT d.video_id, series_day, series_day = a.snapshot_day AS observed, a.play_count,
       (series_day - a.snapshot_day)::INT AS days_stale,
       a.play_count + (b.play_count - a.play_count)::DOUBLE * days_stale
                      / greatest(b.snapshot_day - a.snapshot_day, 1) AS interpolated_plays
FROM days d
ASOF JOIN closes a ON a.video_id = d.video_id AND series_day >= a.snapshot_day
ASOF JOIN closes b ON b.video_id = d.video_id AND series_day <= b.snapshot_day
