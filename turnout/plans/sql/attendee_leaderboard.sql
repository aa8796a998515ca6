-- uses: sort_attendees
SELECT rank::INTEGER AS rank, count, id, name FROM sort_attendees WHERE rank <= 20
