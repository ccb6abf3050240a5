SELECT seq, attempt_id, search_hashtag.name AS tag,
       (row_number() OVER (PARTITION BY attempt_id ORDER BY pos, seq))::INT AS sample_rank,
       id AS video_id
FROM (SELECT DISTINCT * FROM crawl_items)
WHERE search_hashtag.name = 'fyp'
QUALIFY sample_rank <= 3
