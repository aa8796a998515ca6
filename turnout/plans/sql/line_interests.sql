-- uses: enriched_lines
SELECT DISTINCT line_no, date, logged_at, logged_at::DATE AS day, city, tag
FROM (SELECT *, unnest(tags) AS tag FROM enriched_lines)
WHERE tag <> ''
