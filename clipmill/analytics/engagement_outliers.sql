WITH latest AS (
    SELECT DISTINCT ON (video_id) *
    FROM fact_videos
    WHERE video_id IS NOT NULL AND created_at IS NOT NULL AND play_count >= 0
    ORDER BY created_at DESC, interaction_id DESC
), rates AS (
    SELECT video_id, author_category, digg_count / play_count AS like_rate
    FROM latest LEFT JOIN dim_authors USING (author_id)
    WHERE play_count >= 100 AND digg_count > 0
), centred AS (
    SELECT *, ln(like_rate) - median(ln(like_rate)) OVER (PARTITION BY author_category) AS x
    FROM rates
)
SELECT video_id, author_category, like_rate,
       0.6745 * x / nullif(median(abs(x)) OVER (PARTITION BY author_category), 0) AS score
FROM centred
QUALIFY abs(score) > 3.5
