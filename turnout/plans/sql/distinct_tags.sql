-- uses: explode_log_tags
SELECT DISTINCT tag FROM explode_log_tags
