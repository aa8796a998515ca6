-- uses: hits
SELECT tag, event_id, city, date, attending_count FROM hits
