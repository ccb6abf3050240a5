WITH seen AS (
    SELECT video_id, date_trunc('week', created_at)::DATE AS week,
           date_trunc('week', min(created_at) OVER (PARTITION BY video_id))::DATE AS cohort_week
    FROM fact_videos
    WHERE video_id IS NOT NULL AND created_at IS NOT NULL
), ages AS (
    SELECT cohort_week,
           unnest(generate_series(((SELECT max(week) FROM seen) - cohort_week) // 7))::INT
               AS weeks_since
    FROM (SELECT DISTINCT cohort_week FROM seen)
)
SELECT cohort_week, weeks_since, count(DISTINCT video_id) AS cohort_size,
       count(DISTINCT video_id) FILTER (week = cohort_week + 7 * weeks_since) AS seen_videos,
       seen_videos / cohort_size AS retention
FROM ages JOIN seen USING (cohort_week)
GROUP BY cohort_week, weeks_since
