-- uses: checked_log_lines, checked_dictionary_lines, enriched_lines
SELECT 'log_lines' AS source, line_no, coalesce(reason, 'unknown_tag_list') AS reason
FROM checked_log_lines ANTI JOIN enriched_lines USING (line_no)
UNION ALL
SELECT source, line_no, reason FROM checked_dictionary_lines WHERE reason IS NOT NULL
