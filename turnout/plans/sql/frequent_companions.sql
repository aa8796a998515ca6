-- uses: visits
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY id) AS size FROM visits QUALIFY size >= 4)
SELECT a.id AS id_a, b.id AS id_b, count(*) AS n_shared,
       n_shared / (a.size + b.size - n_shared) AS jaccard
FROM sized a JOIN sized b ON a.event_id = b.event_id AND a.id < b.id
GROUP BY a.id, b.id, a.size, b.size
HAVING n_shared >= 4
