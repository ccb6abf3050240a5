WITH readings AS (
    UNPIVOT fact_videos ON digg_count, share_count, play_count, comment_count, collect_count
    INTO NAME counter_name VALUE current_value
)
SELECT interaction_id, counter_name, video_id,
       lag(interaction_id) OVER in_order AS previous_id,
       lag(current_value) OVER in_order AS previous_value,
       current_value,
       max(current_value) OVER in_order AS peak_value
FROM readings
WHERE video_id IS NOT NULL AND created_at IS NOT NULL AND current_value >= 0
WINDOW in_order AS (PARTITION BY video_id, counter_name ORDER BY created_at, interaction_id)
QUALIFY current_value < previous_value
