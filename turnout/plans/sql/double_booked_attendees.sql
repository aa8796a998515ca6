-- uses: placed_visits
SELECT id, count(*) AS n_visits, count(*) FILTER (clashes) AS n_clashing,
       max(n_cities) AS max_cities
FROM (
  SELECT v.id, bool_or(o.city <> v.city) AS clashes,
         count(DISTINCT o.city) FILTER (o.start_time >= v.start_time) AS n_cities
  FROM placed_visits v JOIN placed_visits o
    ON o.id = v.id
   AND o.start_time BETWEEN v.start_time - INTERVAL 2 HOURS AND v.start_time + INTERVAL 2 HOURS
  GROUP BY v.id, v.event_id
)
GROUP BY id HAVING n_clashing > 0
