-- uses: distinct_tags, landed_pages, load_event_pages, hits
WITH answers AS (SELECT DISTINCT tag, event_id FROM load_event_pages WHERE event_id IS NOT NULL),
counts AS (
  SELECT tag,
         (SELECT count(*) FROM answers a WHERE a.tag = t.tag) AS n_service,
         (SELECT count(*) FROM answers a SEMI JOIN event_catalog USING (event_id)
          WHERE a.tag = t.tag) AS n_known,
         (SELECT count(*) FROM hits h WHERE h.tag = t.tag) AS n_local,
         (SELECT count(*) FROM hits h JOIN answers USING (tag, event_id)
          WHERE h.tag = t.tag) AS n_both
  FROM distinct_tags t
  WHERE tag IN (SELECT fetch_key FROM landed_pages WHERE good AND source = 'search_pages')
)
SELECT *, n_both / nullif(n_known, 0) AS recall FROM counts
