-- uses: newest_sightings, distinct_tags
WITH merged AS (
  SELECT tag, city, date, sum(attending_count)::BIGINT AS attends,
         if(count(*) = 1, any_value(description),
            string_agg(coalesce(description, 'null'), ' ')) AS text
  FROM newest_sightings JOIN distinct_tags USING (tag) GROUP BY tag, city, date
), counts AS (
  SELECT tag, city, date, lower(word) AS token, count(*) AS n
  FROM (SELECT *, unnest(regexp_extract_all(text, '\w+')) AS word FROM merged)
  WHERE word NOT SIMILAR TO '[0-9]+|a|and|for|to|the|you|in' GROUP BY ALL
)
SELECT tag, city, date, attends,
       coalesce(array_to_string(list(token || ':' || n ORDER BY n DESC, token)[1:10], ' '), '')
         AS top_tokens
FROM merged LEFT JOIN counts USING (tag, city, date)
GROUP BY tag, city, date, attends
