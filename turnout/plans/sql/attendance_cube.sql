-- uses: hits
WITH per_event AS (
  SELECT tag, city, date, attending_count, count(*) AS n_hits
  FROM hits GROUP BY event_id, attending_count, CUBE (tag, city, date)
)
SELECT tag, city, date, sum(n_hits)::BIGINT AS n_hits, count(*) AS n_events,
       sum(attending_count)::BIGINT AS attends
FROM per_event
GROUP BY tag, city, date
