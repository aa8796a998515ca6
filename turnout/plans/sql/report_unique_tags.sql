-- uses: distinct_tags
SELECT 0::BIGINT AS position, 'Unique tags: ' AS value
UNION ALL
SELECT row_number() OVER (ORDER BY tag), tag FROM distinct_tags
