WITH items AS (
    SELECT seq,
           TRY_CAST(regexp_extract(id, '^[0-9]+$') AS BIGINT) AS video_id,
           TRY_CAST(regexp_extract(author_meta.id, '^[0-9]+$') AS BIGINT) AS author_id,
           text_content, video_meta.duration, web_video_url,
           make_timestamp(create_time * 1000000) AS create_time,
           array_to_string([tag.name FOR tag IN hashtags IF tag.name != ''], ',') AS hashtag_list
    FROM crawl_items
)
SELECT video_id,
       first(author_id ORDER BY seq NULLS FIRST) AS author_id,
       last(text_content ORDER BY seq NULLS FIRST) AS text_content,
       first(duration ORDER BY seq NULLS FIRST) AS duration,
       first(create_time ORDER BY seq NULLS FIRST) AS create_time,
       last(web_video_url ORDER BY seq NULLS FIRST) AS web_video_url,
       last(hashtag_list ORDER BY seq NULLS FIRST) AS hashtag_list,
       count(seq) = count(*) AS is_new
FROM (FROM dim_videos UNION ALL BY NAME FROM items)
WHERE video_id IS NOT NULL
GROUP BY video_id
