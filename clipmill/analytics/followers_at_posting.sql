WITH latest AS (
    SELECT DISTINCT ON (id) * FROM crawl_items WHERE id IS NOT NULL
    ORDER BY fetched_at DESC, seq DESC
), postings AS (
    SELECT id AS video_id, author_meta.id AS author_id,
           make_timestamp(create_time * 1000000) AS posted_at, play_count
    FROM latest
), matched AS (
    SELECT p.*, last(r.author_meta.fans ORDER BY r.fetched_at, r.seq) AS followers,
           max(r.fetched_at) AS read_at
    FROM postings p
    LEFT JOIN crawl_items r
           ON r.author_meta.id = author_id AND r.author_meta.fans >= 0 AND r.fetched_at <= posted_at
    GROUP BY ALL
)
SELECT *, if(followers > 0 AND play_count >= 0, play_count / followers, NULL) AS plays_per_follower
FROM matched
