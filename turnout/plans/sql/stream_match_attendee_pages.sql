-- uses: load_event_pages, landed_pages
SELECT DISTINCT s.page_id AS search_page_id, a.page_id AS attendee_page_id, tag, event_id,
       n_records::INTEGER AS n_attendees
FROM load_event_pages s JOIN landed_pages a ON a.fetch_key = s.event_id
WHERE source = 'attendee_pages' AND good
  AND a.fetched_at BETWEEN s.fetched_at AND s.fetched_at + INTERVAL 6 HOUR
