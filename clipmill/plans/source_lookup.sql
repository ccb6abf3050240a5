WITH spellings AS (
    SELECT source_name, source_url, count(*) AS attempts FROM crawl_runs GROUP BY ALL
)
SELECT s.*, min(id_config) AS id_config, count(id_config) AS registrations
FROM spellings s
LEFT JOIN config_log c
       ON strip_accents(lower(c.source_name)) = strip_accents(lower(s.source_name))
      AND strip_accents(lower(c.source_url)) = strip_accents(lower(s.source_url))
GROUP BY ALL
