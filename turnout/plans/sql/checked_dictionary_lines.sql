WITH lines AS (
  SELECT 'tag_lines' AS source, * FROM tag_lines
  UNION ALL
  SELECT 'city_lines', * FROM city_lines
), split AS (
  SELECT *, regexp_split_to_array(regexp_replace(line, '[ \t\v\f]+$', ''), '[ \t\v\f]+') AS tokens
  FROM lines
  QUALIFY line <> first_value(line) OVER (PARTITION BY source ORDER BY line_no)
)
SELECT source, line_no, tokens[2] AS value,
       CASE WHEN tokens[1] SIMILAR TO '[+-]?[0-9]+' THEN try_cast(tokens[1] AS BIGINT) END AS id,
       CASE WHEN len(tokens) < 2 THEN 'too_few_tokens'
            WHEN id IS NULL THEN 'bad_id'
            WHEN source = 'city_lines' AND try_cast(id AS INTEGER) IS NULL THEN 'bad_id'
       END AS reason
FROM split
