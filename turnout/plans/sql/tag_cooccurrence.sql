-- uses: line_interests, enriched_lines
WITH held AS (SELECT line_no, tag, count(*) OVER (PARTITION BY tag) AS total FROM line_interests)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_lines,
       count(*) * (SELECT count(*) FROM enriched_lines) / (a.total * b.total) AS lift
FROM held a JOIN held b ON a.line_no = b.line_no AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.total, b.total
HAVING count(*) >= 5
