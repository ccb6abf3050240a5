WITH items AS (
    SELECT DISTINCT *,
           TRY_CAST(regexp_extract(id, '^[0-9]+$') AS BIGINT) AS video_id,
           TRY_CAST(regexp_extract(author_meta.id, '^[0-9]+$') AS BIGINT) AS author_id
    FROM crawl_items
), authors AS (
    SELECT DISTINCT ON (author_id) author_id, author_meta.name AS author_name, author_meta.avatar
    FROM items ORDER BY seq DESC
), firsts AS (
    SELECT DISTINCT ON (video_id) * FROM items ORDER BY seq
), lasts AS (
    SELECT DISTINCT ON (video_id) * FROM items ORDER BY seq DESC
)
SELECT f.video_id, f.seq AS interaction_id, f.author_id, author_name, avatar, l.text_content,
       f.video_meta.duration, make_timestamp(f.create_time * 1000000) AS create_time,
       l.web_video_url, l.digg_count, l.share_count, l.play_count, l.comment_count, l.collect_count
FROM firsts f
JOIN lasts l ON l.video_id = f.video_id
LEFT JOIN authors a ON a.author_id = f.author_id
