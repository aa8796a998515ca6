-- uses: enriched_lines
SELECT line_no, date, logged_at, city, coalesce(array_to_string(tags, ','), '') AS tags
FROM enriched_lines
