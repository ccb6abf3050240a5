WITH RECURSIVE mentions AS (
    SELECT author_meta.id AS source, unnest(detailed_mentions).id AS target FROM crawl_items
), edges AS (
    SELECT DISTINCT * FROM mentions WHERE source != target
), accounts AS (
    SELECT account_id, count(*) FILTER (incoming) AS in_degree,
           count(*) FILTER (NOT incoming) AS out_degree, count(*) OVER () AS n
    FROM (SELECT target AS account_id, true AS incoming FROM edges
          UNION ALL SELECT source, false FROM edges)
    GROUP BY account_id
), ranks (step, account_id, influence) AS (
    SELECT 0, account_id, 1 / n FROM accounts
    UNION ALL (
        WITH held AS (
            SELECT *, sum(if(out_degree = 0, influence, 0)) OVER () AS stranded
            FROM ranks JOIN accounts USING (account_id)
        )
        SELECT me.step + 1, me.account_id,
               (0.15 + 0.85 * me.stranded) / me.n
                   + 0.85 * coalesce(sum(giver.influence / giver.out_degree), 0)
        FROM held me
        LEFT JOIN edges ON target = me.account_id
        LEFT JOIN held giver ON giver.account_id = source
        WHERE me.step < 20
        GROUP BY me.step, me.account_id, me.stranded, me.n
    )
)
SELECT account_id, influence, in_degree, out_degree
FROM ranks JOIN accounts USING (account_id)
WHERE step = 20
