-- uses: catalog_events, load_city_dictionary
WITH names AS (SELECT lower(city) FROM load_city_dictionary)
SELECT city, count(*) AS n_events, coalesce(sum(attending_count), 0)::BIGINT AS attends,
       CASE WHEN split_part(city, ' ', 1) IN (FROM names)
            THEN split_part(city, ' ', 1) END AS cut_to
FROM (SELECT lower(trim(city, ' ')) AS city, attending_count FROM catalog_events)
WHERE city <> '' AND city NOT IN (FROM names)
GROUP BY city
