-- uses: placed_interests, scheduled_hits
SELECT tag, event_id, attending_count,
       count(*) FILTER (logged_at < start_time AND logged_at >= start_time - INTERVAL 168 HOUR)
         AS lines_week,
       count(*) FILTER (logged_at < start_time AND logged_at >= start_time - INTERVAL 24 HOUR)
         AS lines_day
FROM scheduled_hits LEFT JOIN placed_interests USING (tag, city)
GROUP BY tag, event_id, attending_count
