WITH uses AS (
    SELECT DISTINCT author_meta.id AS author, lower(unnest(hashtags).name) AS tag FROM crawl_items
), sets AS (
    SELECT *, count(*) OVER (PARTITION BY author) AS size FROM uses WHERE tag != ''
    QUALIFY size >= 5
)
SELECT a.author AS author_a, b.author AS author_b, count(*) AS shared_tags,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM sets a JOIN sets b ON a.tag = b.tag AND a.author < b.author
GROUP BY a.author, b.author, a.size, b.size
HAVING similarity >= 0.4
