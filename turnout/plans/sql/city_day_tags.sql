-- uses: tag_sets
SELECT city, date, coalesce(array_to_string(tags, ','), '') AS tags, len(tags) AS n_tags
FROM tag_sets
