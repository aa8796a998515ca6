-- uses: enrich_logs
SELECT DISTINCT line, date, logged_at, city, tags FROM enrich_logs JOIN log_lines USING (line_no)
