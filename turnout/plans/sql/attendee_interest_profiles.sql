-- uses: visits, hits
WITH names AS (
  SELECT id, first(name ORDER BY n DESC, name) AS name, count(*) AS n_names
  FROM (SELECT id, name, count(DISTINCT event_id) AS n
        FROM attendance WHERE name IS NOT NULL GROUP BY ALL)
  GROUP BY id
), tags AS (
  SELECT id, count(*) AS n_tags, list(tag ORDER BY n DESC, tag)[1:3] AS best
  FROM (SELECT id, tag, count(*) AS n FROM visits JOIN hits USING (event_id) GROUP BY ALL)
  GROUP BY id
)
SELECT id, name, coalesce(n_names, 0) AS n_names, n_events, coalesce(n_tags, 0) AS n_tags,
       coalesce(array_to_string(best, ','), '') AS top_tags
FROM (SELECT id, count(*) AS n_events FROM visits GROUP BY id)
LEFT JOIN names USING (id) LEFT JOIN tags USING (id)
