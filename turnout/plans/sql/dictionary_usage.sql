-- uses: checked_dictionary_lines, load_logs
WITH mentions AS (
  SELECT if(source = 'tag_lines', 'tags', 'cities') AS dictionary, id, value
  FROM checked_dictionary_lines WHERE reason IS NULL
  UNION ALL SELECT 'tags', tags_id, NULL FROM load_logs
  UNION ALL SELECT 'cities', city_id, NULL FROM load_logs
)
SELECT dictionary, id, count(value) AS n_definitions, count(DISTINCT value) AS n_variants,
       count(*) - count(value) AS n_lines,
       CASE WHEN n_definitions = 0 THEN 'unknown' WHEN n_lines = 0 THEN 'unused'
            ELSE 'used' END AS status
FROM mentions
GROUP BY dictionary, id
