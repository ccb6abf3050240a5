WITH weeks AS (
    SELECT author_meta.id AS author_id, date_trunc('week', fetched_at)::DATE AS week_start,
           last(author_meta.fans ORDER BY fetched_at, seq) AS followers
    FROM crawl_items
    WHERE author_meta.id IS NOT NULL AND author_meta.fans >= 0
    GROUP BY ALL
)
SELECT *, ((week_start - lag(week_start) OVER in_order) // 7)::INT AS gap_weeks,
       followers - lag(followers) OVER in_order AS follower_gain,
       follower_gain / nullif(lag(followers) OVER in_order, 0) AS growth_rate
FROM weeks
WINDOW in_order AS (PARTITION BY author_id ORDER BY week_start)
