-- uses: line_interests
WITH cells AS (
  SELECT city, tag, count(*) AS n, sqrt(sum(count(*) ** 2) OVER (PARTITION BY city)) AS length
  FROM line_interests GROUP BY city, tag
)
SELECT a.city AS city_a, b.city AS city_b, count(*) AS n_shared,
       sum(a.n * b.n) / (a.length * b.length) AS cosine
FROM cells a JOIN cells b ON a.tag = b.tag AND a.city < b.city
GROUP BY a.city, b.city, a.length, b.length
