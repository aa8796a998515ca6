-- uses: hits, clean_words
WITH counts AS (
  SELECT tag, word, count(*) AS n FROM hits JOIN clean_words USING (event_id) GROUP BY ALL
), scored AS (
  SELECT *, n * ln((SELECT count(DISTINCT tag) FROM counts) / count(*) OVER (PARTITION BY word))
              AS score
  FROM counts
)
SELECT tag,
       (row_number() OVER (PARTITION BY tag ORDER BY round(score, 9) DESC, word))::INTEGER AS rank,
       word, n, score
FROM scored
QUALIFY rank <= 10
