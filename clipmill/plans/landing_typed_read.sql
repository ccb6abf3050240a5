WITH files AS (
    SELECT DISTINCT file_path, TRY_CAST(file_text AS JSON) AS doc
    FROM landing_files
    WHERE ends_with(file_path, '.json') AND json_type(doc) = 'ARRAY'
), elements AS (
    SELECT file_path, unnest(doc -> '$[*]') AS item,
           generate_subscripts(doc -> '$[*]', 1)::INT - 1 AS pos
    FROM files
)
SELECT file_path, pos,
       if(regexp_matches(item -> '$.id', '^["0-9-]'), item ->> '$.id', NULL) AS video_id,
       if(regexp_matches(item -> '$.authorMeta.id', '^["0-9-]'), item ->> '$.authorMeta.id', NULL)
           AS author_id,
       if(regexp_matches(item -> '$.text', '^["0-9-]'), item ->> '$.text', NULL) AS text_content,
       if(regexp_matches(item -> '$.locationMeta.city', '^["0-9-]'),
          item ->> '$.locationMeta.city', NULL) AS city,
       TRY_CAST(regexp_extract(item -> '$.authorMeta.fans', '^-?[0-9]+$') AS BIGINT) AS fans,
       TRY_CAST(regexp_extract(item -> '$.playCount', '^-?[0-9]+$') AS BIGINT) AS play_count,
       TRY_CAST(regexp_extract(item -> '$.videoMeta.duration', '^-?[0-9]+$') AS INT) AS duration,
       TRY_CAST(regexp_extract(item -> '$.searchHashtag.views', '^-?[0-9]+$') AS BIGINT)
           AS search_views,
       TRY(make_timestamp(
           1000000 * TRY_CAST(regexp_extract(item -> '$.createTime', '^-?[0-9]+$') AS BIGINT)))
           AS create_time,
       if(json_type(item, '$.hashtags') = 'ARRAY', json_array_length(item, '$.hashtags'), NULL)::INT
           AS hashtag_entries
FROM elements
WHERE json_type(item) = 'OBJECT'
