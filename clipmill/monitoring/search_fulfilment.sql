WITH requests AS (
    SELECT DISTINCT attempt_id, unnest(search_tags) AS tag, results_per_page AS requested
    FROM crawl_runs
    WHERE failed_step IS NULL
)
SELECT r.attempt_id, tag, requested, count(DISTINCT seq) AS returned,
       CASE WHEN requested IS NULL THEN 'unknown'
            WHEN returned = 0 THEN 'empty'
            WHEN returned < requested THEN 'short'
            WHEN returned > requested THEN 'excess'
            ELSE 'ok' END AS verdict
FROM requests r
LEFT JOIN crawl_items i ON i.attempt_id = r.attempt_id AND i.search_hashtag.name = tag
WHERE tag IS NOT NULL
GROUP BY r.attempt_id, tag, requested
