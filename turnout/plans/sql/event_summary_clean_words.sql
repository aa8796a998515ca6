-- uses: sum_attendance, hits, clean_words
WITH ranked AS (
  SELECT tag, city, date, word, count(*) AS n,
         row_number() OVER (PARTITION BY tag, city, date ORDER BY n DESC, word) AS rank
  FROM hits JOIN clean_words USING (event_id)
  GROUP BY tag, city, date, word
  QUALIFY rank <= 10
)
SELECT tag, city, date, attends,
       coalesce(string_agg(word || ':' || n, ' ' ORDER BY rank), '') AS top_tokens
FROM sum_attendance LEFT JOIN ranked USING (tag, city, date)
GROUP BY tag, city, date, attends
