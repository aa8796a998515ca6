-- uses: complete_lists
WITH latest AS (
  SELECT * FROM complete_lists
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY last_at DESC, fetch_id DESC) = 1
)
SELECT event_id, id, name, false AS refreshed FROM attendance ANTI JOIN latest USING (event_id)
UNION
SELECT event_id, entry.id, entry.name, true
FROM (SELECT event_id, unnest(entries) AS entry FROM latest)
