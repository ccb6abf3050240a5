WITH runs AS (
    SELECT *, failed_step IS NULL AS ok,
           (SELECT count(DISTINCT seq) FROM crawl_items i WHERE i.attempt_id = r.attempt_id) AS n,
           if(regexp_full_match(date_format, '([^%]|%[YmdHMS])*'), date_format, '%Y-%m-%d %H:%M:%S')
               AS pattern
    FROM crawl_runs r
)
SELECT attempt_id, device_id,
       if(ok, 'SUCCESS', 'FAILED') AS status,
       '[' || status || '] Crawler Report - ' || device_id AS subject,
       if(ok, 'green', 'red') AS colour,
       pattern.replace('%Y', strftime(finished_at, '%Y')).replace('%m', strftime(finished_at, '%m'))
              .replace('%d', strftime(finished_at, '%d')).replace('%H', strftime(finished_at, '%H'))
              .replace('%M', strftime(finished_at, '%M')).replace('%S', strftime(finished_at, '%S'))
           AS report_time,
       if(ok, 'Crawl thành công ' || n || ' items.', 'Lỗi nghiêm trọng tại bước: ' || failed_step)
           AS message,
       if(ok,
          'File: ' || device_id || strftime(finished_at, '_run_%d%m%YT%H%M%SZ.json')
              || chr(10) || 'Run ID: ' || coalesce(run_id, 'None'),
          coalesce(nullif(error_text, ''), 'No details provided.')) AS detail
FROM runs
