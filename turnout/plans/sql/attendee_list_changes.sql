-- uses: complete_lists
SELECT event_id, fetch_id, id, if(list_contains(people, id), 'joined', 'left') AS change,
       last_at AS seen_at
FROM (
  SELECT *, unnest(people || earlier) AS id
  FROM (SELECT * EXCLUDE (entries),
               lag(people) OVER (PARTITION BY event_id ORDER BY last_at, fetch_id) AS earlier
        FROM complete_lists)
)
WHERE list_contains(people, id) <> list_contains(earlier, id)
