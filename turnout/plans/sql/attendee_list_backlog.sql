-- uses: hits, fetch_status
WITH fetches AS (
  SELECT fetch_key AS event_id, max(last_at) FILTER (complete) AS last_complete_at
  FROM fetch_status WHERE source = 'attendee_pages' GROUP BY fetch_key
)
SELECT event_id,
       CASE WHEN f.event_id IS NULL THEN 'never' WHEN last_complete_at IS NULL THEN 'unfinished'
            ELSE 'stale' END AS reason,
       last_complete_at, n_hits
FROM (SELECT event_id, count(*) AS n_hits FROM hits GROUP BY event_id)
LEFT JOIN fetches f USING (event_id)
WHERE last_complete_at IS NULL
   OR epoch_us(last_complete_at + INTERVAL 168 HOUR)
      < (SELECT epoch_us(max(fetched_at)) FROM attendee_pages)
