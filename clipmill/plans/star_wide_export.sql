SELECT f.*, author_name, author_category, text_content, duration, create_time, hashtag_list,
       day_name, calendar_date
FROM fact_videos f
LEFT JOIN dim_authors a ON a.author_id = f.author_id
LEFT JOIN dim_videos v ON v.video_id = f.video_id
LEFT JOIN dim_date d ON d.date_key = f.date_key
