-- uses: join_event_attendees
SELECT id, name, count(*) AS count FROM join_event_attendees GROUP BY id, name
