WITH latest AS (
    SELECT DISTINCT ON (video_id) *
    FROM fact_videos
    WHERE video_id IS NOT NULL AND created_at IS NOT NULL AND play_count >= 0
    ORDER BY created_at DESC, interaction_id DESC
), totals AS (
    SELECT author_id, count(*) AS videos, sum(play_count)::BIGINT AS plays,
           first(video_id ORDER BY play_count DESC, video_id) AS top_video_id
    FROM latest
    WHERE author_id IS NOT NULL
    GROUP BY author_id
)
SELECT author_id, author_name, author_category, videos, plays, top_video_id,
       rank() OVER (PARTITION BY author_category ORDER BY plays DESC) AS category_rank,
       plays / nullif(sum(plays) OVER (PARTITION BY author_category), 0) AS category_share
FROM totals LEFT JOIN dim_authors USING (author_id)
