-- uses: hits, catalog_events
SELECT tag, event_id, h.attending_count, lower(trim(c.city, ' ')) AS city, start_time
FROM hits h JOIN catalog_events c USING (event_id)
WHERE c.city IS NOT NULL AND start_time IS NOT NULL
