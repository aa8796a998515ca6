-- uses: load_logs, tag_lists, load_city_dictionary
SELECT *
FROM load_logs JOIN tag_lists USING (tags_id) LEFT JOIN load_city_dictionary USING (city_id)
