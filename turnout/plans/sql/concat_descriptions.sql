-- uses: hits
SELECT tag, city, date, count(*) AS n_events, sum(attending_count)::BIGINT AS attends,
       CASE WHEN count(*) = 1 THEN any_value(description)
            ELSE string_agg(coalesce(description, 'null'), ' ' ORDER BY event_id) END AS description
FROM hits
GROUP BY tag, city, date
