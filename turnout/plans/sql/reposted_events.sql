-- uses: catalog_events
SELECT event_id, min(event_id) OVER postings AS original_id, count(*) OVER postings AS n_postings,
       attending_count
FROM catalog_events
WHERE name IS NOT NULL AND start_time IS NOT NULL
WINDOW postings AS (PARTITION BY name, description, city, start_time)
QUALIFY event_id <> original_id
