WITH mentions AS (
    SELECT author_meta.id AS author_id, unnest(detailed_mentions).id AS mentioned_id, id, fetched_at
    FROM crawl_items
), edges AS (
    SELECT author_id, mentioned_id, count(DISTINCT id) AS videos,
           min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
    FROM mentions
    WHERE author_id != mentioned_id
    GROUP BY ALL
)
SELECT *,
       EXISTS (FROM edges r WHERE r.author_id = e.mentioned_id AND r.mentioned_id = e.author_id)
           AS is_mutual,
       EXISTS (FROM crawl_items WHERE author_meta.id = e.mentioned_id) AS mentioned_is_crawled
FROM edges e
