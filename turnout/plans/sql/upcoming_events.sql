-- uses: placed_interests, scheduled_hits
SELECT line_no, tag, event_id, start_time
FROM placed_interests JOIN scheduled_hits USING (tag, city)
WHERE start_time > logged_at AND start_time <= logged_at + INTERVAL 168 HOUR
