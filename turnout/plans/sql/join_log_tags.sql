-- uses: load_logs, load_tag_dictionary
SELECT line_no, tags_id, tags, n_tags FROM load_logs JOIN load_tag_dictionary USING (tags_id)
