-- uses: line_interests, enriched_lines
WITH counts AS (SELECT tag, day, count(*) AS n_lines FROM line_interests GROUP BY ALL)
SELECT c.tag, c.day, c.n_lines, coalesce(sum(p.n_lines), 0)::BIGINT AS prior_lines
FROM counts c LEFT JOIN counts p ON p.tag = c.tag AND c.day - p.day BETWEEN 1 AND 7
WHERE c.n_lines >= 5 AND c.day >= (SELECT min(logged_at)::DATE + 7 FROM enriched_lines)
GROUP BY c.tag, c.day, c.n_lines
HAVING 7 * c.n_lines >= 3 * prior_lines
