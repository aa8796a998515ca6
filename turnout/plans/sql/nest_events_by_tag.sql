-- uses: list_events_by_tag
SELECT tag, count(event_id) AS n_events,
       coalesce(string_agg(event_id, ',' ORDER BY event_id), '') AS event_ids,
       coalesce(sum(attending_count), 0)::BIGINT AS attends
FROM list_events_by_tag
GROUP BY tag
