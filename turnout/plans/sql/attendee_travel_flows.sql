-- uses: placed_visits
WITH homes AS (
  SELECT id, city AS home_city FROM placed_visits GROUP BY id, city
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY count(*) DESC, city) = 1
)
SELECT home_city, city AS event_city, count(*) AS n_visits, count(DISTINCT id) AS n_people,
       count(*) / sum(count(*)) OVER (PARTITION BY city) AS share
FROM placed_visits JOIN homes USING (id)
GROUP BY home_city, city
