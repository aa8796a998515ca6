-- uses: line_interests, tag_sets
WITH counts AS (SELECT city, date, tag, count(*) AS n_lines FROM line_interests GROUP BY ALL)
SELECT c.city, c.date,
       (row_number() OVER (PARTITION BY c.city, c.date
                           ORDER BY c.n_lines DESC, tag))::INTEGER AS rank,
       tag, c.n_lines, c.n_lines / s.n_lines AS share
FROM counts c JOIN tag_sets s ON c.city IS NOT DISTINCT FROM s.city AND c.date = s.date
QUALIFY rank <= 10
