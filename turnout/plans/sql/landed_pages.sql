SELECT source, page_id, fetch_id, fetch_key, page_no,
       make_timestamp(epoch_us(fetched_at)) AS fetched_at,
       coalesce(json_type(document, '$.data') = 'ARRAY', false) AS good,
       CASE WHEN good THEN json_extract(document, '$.data[*]') END AS records,
       len([record FOR record IN records IF json_type(record) <> 'NULL']) AS n_records,
       json_extract_string(document, '$.paging.next') IS NULL AS is_last
FROM (
  SELECT *, CASE WHEN json_valid(body) THEN body END AS document
  FROM (SELECT 'search_pages' AS source, * RENAME (tag AS fetch_key) FROM search_pages
        UNION ALL
        SELECT 'attendee_pages', * FROM attendee_pages)
)
