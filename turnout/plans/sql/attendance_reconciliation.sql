-- uses: catalog_events
SELECT coalesce(c.event_id, a.event_id) AS event_id, attending_count AS reported,
       count(a.event_id) AS n_rows, count(DISTINCT id) AS n_people,
       CASE WHEN c.event_id IS NULL THEN 'not_in_catalog'
            WHEN n_rows = 0 THEN 'no_list'
            WHEN attending_count IS NULL THEN 'no_count'
            WHEN n_people = attending_count THEN 'equal'
            WHEN n_people < attending_count THEN 'list_shorter'
            ELSE 'list_longer' END AS status
FROM catalog_events c FULL JOIN attendance a ON c.event_id = a.event_id
GROUP BY c.event_id, a.event_id, attending_count
