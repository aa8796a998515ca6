-- uses: count_attendees
SELECT row_number() OVER (ORDER BY count DESC, id NULLS LAST, name NULLS LAST) AS rank,
       count, id, name
FROM count_attendees
