-- uses: search_events
SELECT city,
       (row_number() OVER (PARTITION BY city
                           ORDER BY count DESC, id NULLS LAST, name NULLS LAST))::INTEGER AS rank,
       count, id, name
FROM (SELECT city, id, name, count(*) AS count
      FROM search_events JOIN attendance USING (event_id) GROUP BY ALL)
QUALIFY rank <= 20
