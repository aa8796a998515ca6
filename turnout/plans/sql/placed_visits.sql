-- uses: visits, catalog_events
SELECT id, event_id, lower(trim(city, ' ')) AS city, start_time
FROM visits JOIN catalog_events USING (event_id)
WHERE trim(city, ' ') <> ''
