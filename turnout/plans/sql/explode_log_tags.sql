-- uses: enriched_lines
SELECT line_no, city, date, unnest(tags) AS tag FROM enriched_lines
