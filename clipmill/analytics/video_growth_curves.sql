WITH closes AS (
    SELECT DISTINCT ON (video_id, snapshot_day) *, created_at::DATE AS snapshot_day
    FROM fact_videos
    WHERE video_id IS NOT NULL AND created_at IS NOT NULL AND play_count >= 0
    ORDER BY created_at DESC, interaction_id DESC
), points AS (
    SELECT video_id, play_count, ln(epoch(created_at - create_time) / 3600) AS x,
           ln(play_count) AS y
    FROM closes JOIN dim_videos USING (video_id)
    WHERE created_at > create_time AND play_count > 0
)
SELECT video_id, count(*) AS points, regr_slope(y, x) AS exponent, corr(y, x) ** 2 AS r_squared,
       exp(regr_intercept(y, x) + exponent * max(x)) AS fitted_last_plays
FROM points
GROUP BY video_id
HAVING count(*) >= 3 AND count(DISTINCT play_count) > 1
