WITH closes AS (
    SELECT DISTINCT ON (video_id, snapshot_day) *, created_at::DATE AS snapshot_day
    FROM fact_videos
    WHERE video_id IS NOT NULL AND created_at IS NOT NULL AND play_count >= 0
    ORDER BY created_at DESC, interaction_id DESC
), gains AS (
    SELECT *, coalesce(play_count - lag(play_count) OVER days, 0) AS gain
    FROM closes
    WINDOW days AS (PARTITION BY video_id ORDER BY snapshot_day)
), past AS (
    SELECT d.*, d.snapshot_day - g.snapshot_day AS days_ago, video_id, gain
    FROM (SELECT DISTINCT author_id, snapshot_day FROM gains) d JOIN gains g USING (author_id)
)
SELECT author_id, snapshot_day,
       (sum(gain) FILTER (days_ago = 0))::BIGINT AS day_gain,
       (sum(gain) FILTER (days_ago BETWEEN 0 AND 6))::BIGINT AS gain_7d,
       count(DISTINCT video_id) FILTER (days_ago BETWEEN 0 AND 6) AS videos_7d,
       coalesce(sum(gain) FILTER (days_ago BETWEEN 7 AND 13), 0)::BIGINT AS previous_gain_7d
FROM past
GROUP BY author_id, snapshot_day
