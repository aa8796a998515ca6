-- uses: distinct_tags, event_terms, catalog_events
WITH lengths AS (
  SELECT event_id, count(term) AS length, count(*) OVER () AS n, avg(count(term)) OVER () AS mean
  FROM catalog_events LEFT JOIN event_terms USING (event_id) GROUP BY event_id
), postings AS (
  SELECT tag, event_id, count(*)::DOUBLE AS f, (count(*) OVER (PARTITION BY tag))::DOUBLE AS d
  FROM distinct_tags JOIN event_terms ON lower(tag) = term GROUP BY tag, event_id
), scored AS (
  SELECT tag, event_id,
         ln(1 + (n - d + 0.5) / (d + 0.5))
           * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length / mean)) AS score
  FROM postings JOIN lengths USING (event_id)
)
SELECT tag,
       (row_number() OVER (PARTITION BY tag
                           ORDER BY round(score, 9) DESC, event_id))::INTEGER AS rank,
       event_id, score
FROM scored
QUALIFY rank <= 10
