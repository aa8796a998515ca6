-- uses: concat_descriptions
SELECT tag, city, date, lower(word) AS token, count(*) AS n,
       (row_number() OVER (PARTITION BY tag, city, date ORDER BY n DESC, token))::INTEGER AS rank
FROM (SELECT *, unnest(regexp_extract_all(description, '\w+')) AS word FROM concat_descriptions)
WHERE word NOT SIMILAR TO '[0-9]+|a|and|for|to|the|you|in'
GROUP BY tag, city, date, token
