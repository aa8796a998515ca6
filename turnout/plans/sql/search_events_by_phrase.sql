-- uses: distinct_tags, event_terms
WITH phrases AS (
  SELECT tag, len(terms) AS length, unnest(terms) AS term, generate_subscripts(terms, 1) AS place
  FROM (SELECT tag, regexp_extract_all(lower(tag), '[\p{L}\p{N}_]+') AS terms FROM distinct_tags)
  WHERE len(terms) > 1
), matches AS (
  SELECT tag, event_id
  FROM phrases JOIN event_terms USING (term)
  GROUP BY tag, event_id, field, position - place, length
  HAVING count(*) = length
)
SELECT tag, event_id, count(*) AS n_matches FROM matches GROUP BY tag, event_id
