-- uses: visits
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY event_id) AS size FROM visits)
SELECT a.event_id AS event_a, b.event_id AS event_b, count(*) AS n_shared,
       n_shared / (a.size + b.size - n_shared) AS jaccard
FROM sized a JOIN sized b ON a.id = b.id AND a.event_id < b.event_id
GROUP BY a.event_id, b.event_id, a.size, b.size
HAVING n_shared >= 3 AND 5 * n_shared >= a.size + b.size - n_shared
