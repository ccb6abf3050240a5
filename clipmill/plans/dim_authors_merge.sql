WITH crawled AS (
    SELECT DISTINCT ON (author_id)
           TRY_CAST(regexp_extract(author_meta.id, '^[0-9]+$') AS BIGINT) AS author_id,
           author_meta.name, author_meta.avatar
    FROM crawl_items
    WHERE author_id IS NOT NULL
    ORDER BY seq DESC
)
SELECT author_id,
       if(c.author_id IS NULL, d.author_name, c.name) AS author_name,
       if(c.author_id IS NULL, d.avatar_url, c.avatar) AS avatar_url,
       author_category,
       CASE WHEN d.author_id IS NULL THEN 'inserted'
            WHEN c.author_id IS NULL THEN 'untouched'
            WHEN c.name IS DISTINCT FROM d.author_name
              OR split_part(c.avatar, '?', 1) IS DISTINCT FROM split_part(d.avatar_url, '?', 1)
            THEN 'updated'
            ELSE 'same' END AS change_kind
FROM dim_authors d FULL JOIN crawled c USING (author_id)
