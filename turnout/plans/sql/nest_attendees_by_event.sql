-- uses: search_events
WITH lists AS (
  SELECT event_id, count(*) AS n,
         string_agg(coalesce(id, 'null') || ':' || coalesce(name, 'null'), ';'
                    ORDER BY id NULLS LAST, name NULLS LAST) AS entries
  FROM attendance GROUP BY event_id
)
SELECT tag, event_id, coalesce(n, 0) AS n_attendees, coalesce(entries, '') AS attendees
FROM search_events LEFT JOIN lists USING (event_id)
