-- uses: join_event_attendees
SELECT (row_number() OVER (ORDER BY count DESC, id NULLS LAST, name NULLS LAST))::INTEGER AS rank,
       count, id, name
FROM (SELECT id, name, count(DISTINCT event_id) AS count FROM join_event_attendees GROUP BY ALL)
QUALIFY rank <= 20
