WITH seen AS (
    SELECT calendar_date AS day FROM dim_date
    UNION SELECT created_at::DATE FROM fact_videos
    UNION SELECT fetched_at::DATE FROM crawl_items
), days AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM seen
)
SELECT *, false AS is_new FROM dim_date
UNION ALL
SELECT strftime(day, '%Y%m%d')::BIGINT AS new_key, dayname(day), day, true
FROM days
WHERE new_key NOT IN (SELECT date_key FROM dim_date)
