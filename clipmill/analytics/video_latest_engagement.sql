SELECT video_id, author_id,
       count(*) OVER video AS snapshots,
       min(created_at) OVER video AS first_seen, max(created_at) OVER video AS last_seen,
       digg_count, share_count, play_count, comment_count, collect_count,
       if(play_count > 0 AND least(digg_count, share_count, comment_count, collect_count) >= 0,
          (digg_count::HUGEINT + share_count + comment_count + collect_count) / play_count,
          NULL) AS engagement_rate
FROM fact_videos
WHERE video_id IS NOT NULL AND created_at IS NOT NULL
WINDOW video AS (PARTITION BY video_id)
QUALIFY row_number() OVER (video ORDER BY created_at DESC, interaction_id DESC) = 1
