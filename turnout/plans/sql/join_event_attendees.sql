-- uses: hits
SELECT tag, event_id, id, a.name FROM hits JOIN attendance a USING (event_id)
