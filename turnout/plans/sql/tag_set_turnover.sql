-- uses: enriched_lines
WITH sets AS (
  SELECT city, logged_at::DATE AS day,
         [tag FOR tag IN list_distinct(flatten(list(tags))) IF tag <> ''] AS tags
  FROM enriched_lines WHERE logged_at IS NOT NULL GROUP BY city, day
), compared AS (
  SELECT s.city, s.day, any_value(s.tags) AS today,
         coalesce(any_value(e.tags) FILTER (e.day = s.day - 1), []) AS yesterday,
         list_distinct(flatten(list(coalesce(e.tags, [])))) AS ever
  FROM sets s LEFT JOIN sets e ON s.city IS NOT DISTINCT FROM e.city AND e.day < s.day
  GROUP BY s.city, s.day
)
SELECT city, day, len(list_intersect(today, yesterday)) AS n_kept, len(today) - n_kept AS n_added,
       len(yesterday) - n_kept AS n_dropped,
       len(today) - len(list_intersect(today, ever)) AS n_first_seen
FROM compared
