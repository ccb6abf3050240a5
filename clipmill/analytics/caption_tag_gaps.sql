WITH latest AS (
    SELECT DISTINCT ON (id) * FROM crawl_items WHERE id IS NOT NULL
    ORDER BY fetched_at DESC, seq DESC
), written AS (
    SELECT id AS video_id,
           lower(unnest(regexp_extract_all(text_content, '#([\pL\pM\p{Nd}_]+)', 1))) AS tag,
           coalesce(list_distinct([lower(h.name) FOR h IN hashtags IF h.name != '']), []) AS listed
    FROM latest
)
SELECT video_id, tag, count(*) AS occurrences, len(listed) AS listed_tags
FROM written
WHERE NOT list_contains(listed, tag)
GROUP BY ALL
