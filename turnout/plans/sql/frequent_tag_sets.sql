-- uses: line_interests, enriched_lines
WITH threshold AS (SELECT greatest(5, count(*) / 1000) AS least FROM enriched_lines),
held AS (
  SELECT line_no, tag FROM line_interests
  QUALIFY count(*) OVER (PARTITION BY tag) >= (SELECT least FROM threshold)
), twos AS (
  SELECT line_no, [a.tag, b.tag] AS tags FROM held a JOIN held b USING (line_no) WHERE a.tag < b.tag
), threes AS (
  SELECT line_no, tags || [tag] AS tags FROM twos JOIN held USING (line_no) WHERE twos.tags[2] < tag
), fours AS (
  SELECT line_no, tags || [tag] FROM threes JOIN held USING (line_no) WHERE tags[3] < tag
)
SELECT array_to_string(s.tags, ',') AS tags, len(s.tags)::INTEGER AS n_tags, count(*) AS n_lines
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours) s
GROUP BY s.tags
HAVING count(*) >= (SELECT least FROM threshold)
