SELECT line_no, line
FROM tag_lines
WHERE line <> (SELECT line FROM tag_lines ORDER BY line_no LIMIT 1)
