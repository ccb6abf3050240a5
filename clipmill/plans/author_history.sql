WITH readings AS (
    SELECT DISTINCT ON (author_id, fetched_at)
           author_meta.id AS author_id, fetched_at, author_meta.name AS author_name,
           author_meta.verified, split_part(author_meta.avatar, '?', 1) AS avatar_path
    FROM crawl_items
    WHERE author_id IS NOT NULL
    ORDER BY seq DESC
), starts AS (
    SELECT * FROM readings
    WINDOW by_time AS (PARTITION BY author_id ORDER BY fetched_at)
    QUALIFY row_number() OVER by_time = 1
         OR author_name IS DISTINCT FROM lag(author_name) OVER by_time
         OR verified IS DISTINCT FROM lag(verified) OVER by_time
         OR avatar_path IS DISTINCT FROM lag(avatar_path) OVER by_time
)
SELECT author_id, row_number() OVER versions AS version_no, author_name, verified, avatar_path,
       fetched_at AS valid_from, lead(fetched_at) OVER versions AS valid_to
FROM starts
WINDOW versions AS (PARTITION BY author_id ORDER BY fetched_at)
