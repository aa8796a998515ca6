-- uses: event_summary, upsert_event_catalog, distinct_tags
WITH mentions AS (
  SELECT description, coalesce(attending_count, 0) AS attending, coalesce(city, 'Unknown') AS city,
         coalesce(strftime(start_time, '%Y-%m-%d'), '2000-01-01') AS date,
         unnest(list_distinct(
           regexp_extract_all(lower(concat_ws(' ', name, description)), '[\p{L}\p{N}_]+'))) AS term
  FROM upsert_event_catalog
), merged AS (
  SELECT tag, city, date, sum(attending)::BIGINT AS attends,
         if(count(*) = 1, any_value(description),
            string_agg(coalesce(description, 'null'), ' ')) AS text
  FROM mentions JOIN distinct_tags ON lower(tag) = term GROUP BY tag, city, date
), counts AS (
  SELECT tag, city, date, lower(word) AS token, count(*) AS n
  FROM (SELECT *, unnest(regexp_extract_all(text, '\w+')) AS word FROM merged)
  WHERE word NOT SIMILAR TO '[0-9]+|a|and|for|to|the|you|in' GROUP BY ALL
), rebuilt AS (
  SELECT tag, city, date, attends,
         coalesce(array_to_string(list(token || ':' || n ORDER BY n DESC, token)[1:10], ' '), '')
           AS top_tokens
  FROM merged LEFT JOIN counts USING (tag, city, date) GROUP BY tag, city, date, attends
)
SELECT tag, city, date,
       CASE WHEN o.attends IS NULL THEN 'inserted' WHEN r.attends IS NULL THEN 'deleted'
            ELSE 'updated' END AS change,
       o.attends AS old_attends, r.attends, r.top_tokens
FROM event_summary o FULL JOIN rebuilt r USING (tag, city, date)
WHERE o.attends IS DISTINCT FROM r.attends OR o.top_tokens <> r.top_tokens
