-- uses: placed_interests, upcoming_events
WITH totals AS (
  SELECT city, tag, count(*) AS n_lines, count(*) - count(served) AS n_unserved
  FROM placed_interests
  LEFT JOIN (SELECT DISTINCT line_no, tag, true AS served FROM upcoming_events) USING (line_no, tag)
  GROUP BY city, tag
)
SELECT city, (row_number() OVER (PARTITION BY city ORDER BY n_unserved DESC, tag))::INTEGER AS rank,
       tag, n_lines, n_unserved
FROM totals
WHERE n_unserved > 0
QUALIFY rank <= 10
