-- uses: attendee_leaderboard
SELECT rank, count,
       if(length(id) > 20, left(id, 17) || '...', coalesce(id, 'null')) AS id,
       if(length(name) > 20, left(name, 17) || '...', coalesce(name, 'null')) AS name
FROM attendee_leaderboard
