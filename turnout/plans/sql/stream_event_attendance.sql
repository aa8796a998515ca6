-- uses: newest_sightings
SELECT tag, city, date, count(*) AS n_events, sum(attending_count)::BIGINT AS attends
FROM newest_sightings
GROUP BY tag, city, date
