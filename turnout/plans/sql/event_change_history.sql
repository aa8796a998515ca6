-- uses: load_event_pages
WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY fetched_at, page_id, pos) AS turn
  FROM load_event_pages WHERE event_id IS NOT NULL
), islands AS (
  SELECT *, turn - row_number() OVER (PARTITION BY event_id, attending_count, city, start_time
                                      ORDER BY turn) AS island
  FROM numbered
)
SELECT event_id, (row_number() OVER versions)::INTEGER AS version,
       attending_count, city, start_time,
       min(fetched_at) AS valid_from, lead(min(fetched_at)) OVER versions AS valid_to,
       count(*) AS n_sightings
FROM islands
GROUP BY event_id, attending_count, city, start_time, island
WINDOW versions AS (PARTITION BY event_id ORDER BY min(turn))
