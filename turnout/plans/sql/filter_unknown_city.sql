-- uses: hits
SELECT tag, event_id, date, attending_count,
       (sum(attending_count) OVER (PARTITION BY tag, date))::BIGINT AS group_attends
FROM hits
WHERE city = 'Unknown'
