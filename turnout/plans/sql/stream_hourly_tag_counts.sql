-- uses: line_interests
SELECT date_trunc('hour', logged_at) AS hour_start, tag, count(*) FILTER (NOT late) AS n_lines,
       count(*) FILTER (late) AS n_late
FROM (SELECT *, epoch_us(arrived_at) - epoch_us(logged_at) > 7200e6 AS late
      FROM line_interests JOIN log_lines USING (line_no))
WHERE logged_at IS NOT NULL
GROUP BY hour_start, tag
