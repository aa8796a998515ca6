-- uses: tokenize_descriptions
SELECT event_id, lower(word) AS word
FROM tokenize_descriptions
WHERE lower(word) NOT SIMILAR TO '[0-9]+|a|and|for|to|the|you|in'
