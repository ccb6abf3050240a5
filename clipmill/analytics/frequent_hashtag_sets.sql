WITH RECURSIVE latest AS (
    SELECT DISTINCT ON (id) * FROM crawl_items WHERE id IS NOT NULL
    ORDER BY fetched_at DESC, seq DESC
), uses AS (
    SELECT *, unnest(list_distinct([lower(h.name) FOR h IN hashtags IF h.name != ''])) AS tag
    FROM latest
), carried (id, tags, videos) AS (
    SELECT id, []::VARCHAR[], 0::BIGINT FROM latest
    UNION ALL
    SELECT id, list_append(tags, tag), count(*) OVER (PARTITION BY tags, tag) AS carriers
    FROM carried JOIN uses USING (id)
    WHERE len(tags) = 0 OR tag > tags[-1]
    QUALIFY carriers >= 5 AND carriers * 200 >= (SELECT count(*) FROM latest)
)
SELECT DISTINCT tags, len(tags)::INT AS set_size, videos,
       videos / (SELECT count(*) FROM latest) AS support
FROM carried
WHERE len(tags) >= 2
