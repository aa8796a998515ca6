-- uses: line_interests
WITH marked AS (
  SELECT *, logged_at > lag(logged_at) OVER (PARTITION BY city, tag ORDER BY logged_at)
                        + INTERVAL 30 MINUTE AS starts_burst
  FROM line_interests WHERE city IS NOT NULL AND logged_at IS NOT NULL
)
SELECT city, tag, min(logged_at) AS first_at, max(logged_at) AS last_at, count(*) AS n_lines
FROM (SELECT *, count(*) FILTER (starts_burst)
                  OVER (PARTITION BY city, tag ORDER BY logged_at) AS burst
      FROM marked)
GROUP BY city, tag, burst
HAVING count(*) >= 3
