-- uses: page_records
SELECT page_id, pos, fetch_key AS event_id, (record ->> 'id') AS id, (record ->> 'name') AS name
FROM page_records
WHERE source = 'attendee_pages'
