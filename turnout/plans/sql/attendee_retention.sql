-- uses: visits, catalog_events
WITH active AS (
  SELECT id, week, min(week) OVER (PARTITION BY id) AS cohort_week
  FROM (SELECT id, date_trunc('week', start_time)::DATE AS week
        FROM visits JOIN catalog_events USING (event_id) WHERE start_time IS NOT NULL)
), cohorts AS (SELECT cohort_week, count(DISTINCT id) AS size FROM active GROUP BY cohort_week)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS week_offset,
       count(DISTINCT id) AS n_people, n_people / size AS share
FROM active JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, week, size
