-- uses: tag_lists
SELECT tags_id, coalesce(array_to_string(tags, ','), '') AS tags, len(tags)::INTEGER AS n_tags
FROM tag_lists
