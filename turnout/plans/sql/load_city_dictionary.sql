-- uses: checked_dictionary_lines
SELECT try_cast(id AS INTEGER) AS city_id, value AS city
FROM checked_dictionary_lines
WHERE source = 'city_lines' AND reason IS NULL
QUALIFY line_no = max(line_no) OVER (PARTITION BY id)
