-- uses: checked_dictionary_lines
SELECT id, value
FROM checked_dictionary_lines
WHERE source = 'tag_lines' AND reason IS NULL
QUALIFY line_no = max(line_no) OVER (PARTITION BY id)
