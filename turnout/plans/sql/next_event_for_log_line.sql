-- uses: enriched_lines, upcoming_events
SELECT line_no, event_id, tag, start_time
FROM enriched_lines LEFT JOIN upcoming_events USING (line_no)
QUALIFY row_number() OVER (PARTITION BY line_no ORDER BY start_time, event_id, tag) = 1
