-- uses: load_logs
WITH lines AS (
  SELECT collector, make_timestamp(epoch_us(arrived_at))::DATE AS day, date IS NOT NULL AS is_valid,
         row_number() OVER (PARTITION BY line ORDER BY arrived_at, line_no) AS arrival,
         epoch_us(arrived_at) - epoch_us(logged_at) AS delay
  FROM log_lines LEFT JOIN load_logs USING (line_no)
)
SELECT collector, day, count(*) AS n_lines, count(*) FILTER (NOT is_valid) AS n_malformed,
       count(*) FILTER (is_valid AND arrival > 1) AS n_repeats,
       count(*) FILTER (delay > 7200e6) AS n_late,
       floor(max(delay) / 1e6)::BIGINT AS max_delay_seconds
FROM lines
GROUP BY collector, day
