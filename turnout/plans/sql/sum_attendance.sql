-- uses: hits
SELECT tag, city, date, count(*) AS n_events, sum(attending_count)::BIGINT AS attends
FROM hits
GROUP BY tag, city, date
