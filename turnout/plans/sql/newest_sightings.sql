-- uses: load_event_pages
SELECT tag, event_id, description, coalesce(attending_count, 0) AS attending_count,
       coalesce(city, 'Unknown') AS city,
       coalesce(strftime(start_time, '%Y-%m-%d'), '2000-01-01') AS date
FROM load_event_pages
WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tag, event_id
                           ORDER BY fetched_at DESC, page_id DESC, pos DESC) = 1
