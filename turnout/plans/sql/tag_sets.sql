-- uses: enriched_lines
SELECT city, date, list_sort(list_distinct(flatten(list(tags)))) AS tags, count(*) AS n_lines
FROM enriched_lines
GROUP BY city, date
