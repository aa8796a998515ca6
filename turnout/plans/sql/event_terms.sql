-- uses: catalog_events
SELECT event_id, field, unnest(terms) AS term, generate_subscripts(terms, 1) AS position
FROM (
  SELECT event_id, field, regexp_extract_all(lower(text), '[\p{L}\p{N}_]+') AS terms
  FROM (SELECT event_id, unnest([1, 2]) AS field, unnest([name, description]) AS text
        FROM catalog_events)
)
