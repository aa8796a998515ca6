-- uses: line_interests, fetch_status
WITH searches AS (
  SELECT fetch_key AS tag, max(last_at) FILTER (complete) AS last_complete_at
  FROM fetch_status WHERE source = 'search_pages' GROUP BY fetch_key
)
SELECT tag,
       CASE WHEN s.tag IS NULL THEN 'never' WHEN last_complete_at IS NULL THEN 'unfinished'
            ELSE 'stale' END AS reason,
       last_complete_at, n_lines
FROM (SELECT tag, count(*) AS n_lines FROM line_interests GROUP BY tag)
LEFT JOIN searches s USING (tag)
WHERE last_complete_at IS NULL
   OR epoch_us(last_complete_at + INTERVAL 168 HOUR)
      < (SELECT epoch_us(max(fetched_at)) FROM search_pages)
