-- uses: fetch_status, walked_pages, load_attendee_pages
SELECT s.fetch_key AS event_id, fetch_id, last_at,
       coalesce(list({'id': id, 'name': name}) FILTER (pos IS NOT NULL), []) AS entries,
       list_distinct(list(id)) AS people
FROM fetch_status s
JOIN walked_pages USING (source, fetch_id, fetch_key)
LEFT JOIN load_attendee_pages USING (page_id)
WHERE complete AND source = 'attendee_pages'
GROUP BY s.fetch_key, fetch_id, last_at
