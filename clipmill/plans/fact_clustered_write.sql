SELECT date_key, count(*) AS fact_rows,
       count(DISTINCT author_id) AS authors, count(DISTINCT video_id) AS videos,
       min(interaction_id) AS min_interaction_id, max(interaction_id) AS max_interaction_id,
       max(play_count) AS max_play_count
FROM fact_videos
GROUP BY date_key
