WITH RECURSIVE mentions AS (
    SELECT author_meta.id AS source, unnest(detailed_mentions).id AS target FROM crawl_items
), edges AS (
    SELECT DISTINCT * FROM mentions WHERE source != target
), seeds AS (
    SELECT author_meta.id AS seed FROM crawl_items WHERE seed IS NOT NULL
    GROUP BY seed HAVING last(author_meta.verified ORDER BY fetched_at, seq)
), reached (account_id, hops, nearest_seed) USING KEY (account_id) AS (
    SELECT seed, 0, seed FROM seeds
    UNION ALL
    SELECT target, min(hops) + 1, min(nearest_seed)
    FROM reached JOIN edges ON source = account_id
    WHERE target NOT IN (SELECT account_id FROM recurring.reached)
    GROUP BY target
)
SELECT * FROM reached
