-- uses: landed_pages
SELECT *
FROM (SELECT source, page_id, fetch_key, fetched_at, unnest(records) AS record,
             (generate_subscripts(records, 1) - 1)::INTEGER AS pos
      FROM landed_pages)
WHERE json_type(record) <> 'NULL'
