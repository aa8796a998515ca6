-- uses: load_logs, load_city_dictionary
SELECT line_no, city_id, city FROM load_logs LEFT JOIN load_city_dictionary USING (city_id)
