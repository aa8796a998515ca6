-- uses: landed_pages
SELECT page_id, fetch_key AS event_id, len(records)::INTEGER AS n_entries,
       n_records::INTEGER AS n_records
FROM landed_pages
WHERE source = 'attendee_pages' AND good
