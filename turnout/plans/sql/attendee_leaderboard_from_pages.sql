-- uses: newest_sightings, distinct_tags, load_attendee_pages
SELECT (row_number() OVER (ORDER BY count(*) DESC, id NULLS LAST, name NULLS LAST))::INTEGER
         AS rank,
       count(*) AS count, id, name
FROM newest_sightings
JOIN distinct_tags USING (tag)
JOIN (SELECT DISTINCT event_id, id, name FROM load_attendee_pages) USING (event_id)
GROUP BY id, name
QUALIFY rank <= 20
