-- uses: distinct_tags, event_terms, normalize_events
SELECT *
FROM (SELECT DISTINCT tag, event_id FROM distinct_tags JOIN event_terms ON lower(tag) = term)
JOIN normalize_events USING (event_id)
