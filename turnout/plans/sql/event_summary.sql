-- uses: sum_attendance, top_tokens
SELECT tag, city, date, attends,
       coalesce(string_agg(token || ':' || n, ' ' ORDER BY rank), '') AS top_tokens
FROM sum_attendance LEFT JOIN top_tokens USING (tag, city, date)
GROUP BY tag, city, date, attends
