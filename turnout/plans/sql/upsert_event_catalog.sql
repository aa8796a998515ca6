-- uses: catalog_events, load_event_pages
WITH newest AS (
  SELECT event_id, name, description, attending_count, city, start_time
  FROM load_event_pages WHERE event_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id
                             ORDER BY fetched_at DESC, page_id DESC, pos DESC) = 1
), changed AS (FROM newest EXCEPT FROM catalog_events)
SELECT *, if(event_id IN (SELECT event_id FROM catalog_events), 'updated', 'inserted') AS change
FROM changed
UNION ALL
SELECT *, 'unchanged' FROM catalog_events ANTI JOIN changed USING (event_id)
