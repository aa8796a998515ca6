SELECT *,
       CASE WHEN len(tokens) < 15 THEN 'too_few_tokens'
            WHEN city_id IS NULL OR tags_id IS NULL THEN 'bad_id'
            WHEN length(tokens[2]) < 8 THEN 'short_stamp' END AS reason
FROM (
  SELECT *,
         regexp_split_to_array(regexp_replace(line, '[ \t\v\f]+$', ''), '[ \t\v\f]+') AS tokens,
         CASE WHEN tokens[-15] SIMILAR TO '[+-]?[0-9]+'
              THEN try_cast(tokens[-15] AS INTEGER) END AS city_id,
         CASE WHEN tokens[-2] SIMILAR TO '[+-]?[0-9]+'
              THEN try_cast(tokens[-2] AS BIGINT) END AS tags_id
  FROM log_lines
)
