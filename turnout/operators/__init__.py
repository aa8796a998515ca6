"""Reusable DataFrame transformations.

Schemas of the DataFrames shared across modules:

``logs``             line_no, date, logged_at, city_id, tags_id
``tag_dictionary``   tags_id, tags (array)
``city_dictionary``  city_id, city
``enriched``         ``logs`` joined with tags and city
``traffic``          ``enriched`` after aggregation: each row represents n_lines log lines
``catalog``          event_id (unique), name, description, attending_count, city, start_time
``events``           ``catalog`` with defaults filled in and date in place of start_time
``hits``             tag, plus the columns of a matching event
``attendance``       event_id, id, name
"""
