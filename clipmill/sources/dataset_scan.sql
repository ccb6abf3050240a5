SELECT DISTINCT seq, run_id, dataset_id, pos, id AS video_id, author_meta.id AS author_id,
       text_content, play_count, search_hashtag.views AS search_views,
       len(hashtags)::INT AS hashtag_entries
FROM crawl_items JOIN crawl_runs USING (attempt_id)
WHERE run_id != '' AND dataset_id != ''
