-- uses: distinct_tags, hits
SELECT tag, event_id, name, city, date, attending_count
FROM distinct_tags LEFT JOIN hits USING (tag)
