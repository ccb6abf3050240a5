WITH RECURSIVE mentions AS (
    SELECT author_meta.id AS source, unnest(detailed_mentions).id AS target FROM crawl_items
), edges AS (
    SELECT DISTINCT * FROM mentions WHERE source != target
), links AS (
    FROM edges UNION SELECT target, source FROM edges
), accounts AS (
    SELECT source AS account_id FROM links
    UNION SELECT author_meta.id FROM crawl_items WHERE author_meta.id IS NOT NULL
), reached (account_id, origin) AS (
    SELECT account_id, account_id FROM accounts
    UNION
    SELECT target, origin FROM reached JOIN links ON source = account_id WHERE origin < target
)
SELECT account_id, min(origin) AS component_id,
       count(*) OVER (PARTITION BY min(origin)) AS component_size
FROM reached
GROUP BY account_id
