-- uses: line_interests
SELECT line_no, logged_at, day, lower(trim(city, ' ')) AS city, tag
FROM line_interests
WHERE city IS NOT NULL AND logged_at IS NOT NULL
