WITH snapshots AS (
    SELECT DISTINCT ON (video_id, created_at) *
    FROM fact_videos
    WHERE video_id IS NOT NULL AND created_at IS NOT NULL AND play_count >= 0
    ORDER BY interaction_id DESC
), ages AS (
    SELECT video_id, create_time, unnest([24, 72, 168]) AS age_hours FROM dim_videos
), targets AS (
    SELECT *, create_time + to_hours(age_hours) AS target FROM ages WHERE create_time IS NOT NULL
)
SELECT t.video_id, age_hours, a.created_at AS before_at, b.created_at AS after_at,
       a.play_count + if(before_at = after_at, 0, (b.play_count - a.play_count)
                         * epoch(target - before_at) / epoch(after_at - before_at)) AS plays
FROM targets t
ASOF JOIN snapshots a ON a.video_id = t.video_id AND target >= a.created_at
ASOF JOIN snapshots b ON b.video_id = t.video_id AND target <= b.created_at
