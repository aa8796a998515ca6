-- uses: checked_log_lines
SELECT line_no, left(tokens[2], 8) AS date,
       CASE WHEN strftime(parsed, '%Y%m%d%H%M%S') = tokens[2] AND year(parsed) > 0
            THEN parsed END AS logged_at,
       city_id, tags_id
FROM (SELECT *, try_strptime(tokens[2], '%Y%m%d%H%M%S') AS parsed FROM checked_log_lines)
WHERE reason IS NULL
