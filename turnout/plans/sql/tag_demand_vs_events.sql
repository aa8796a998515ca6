-- uses: placed_interests, scheduled_hits
SELECT tag, city, day, count(line_no) AS n_lines, count(event_id) AS n_events,
       coalesce(sum(attending_count), 0)::BIGINT AS attends
FROM (FROM placed_interests
      UNION ALL BY NAME
      SELECT *, start_time::DATE AS day FROM scheduled_hits WHERE city <> '')
GROUP BY tag, city, day
