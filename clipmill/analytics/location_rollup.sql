WITH latest AS (
    SELECT DISTINCT ON (id) * FROM crawl_items WHERE id IS NOT NULL
    ORDER BY fetched_at DESC, seq DESC
), located AS (
    SELECT coalesce(nullif(location_meta.country_code, ''), 'unknown') AS country_code,
           coalesce(nullif(location_meta.city_code, ''), 'unknown') AS city_code,
           location_meta.location_id, author_meta.id AS author_id, play_count
    FROM latest
    WHERE location_meta.location_id != ''
)
SELECT CASE WHEN location_id IS NOT NULL THEN 'place'
            WHEN city_code IS NOT NULL THEN 'city'
            WHEN country_code IS NOT NULL THEN 'country'
            ELSE 'total' END AS grain,
       country_code, city_code, location_id, count(*) AS videos,
       count(DISTINCT author_id) AS authors, sum(greatest(play_count, 0))::BIGINT AS plays
FROM located
GROUP BY ROLLUP (country_code, city_code, location_id)
HAVING count(*) > 0
