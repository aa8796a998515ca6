-- uses: catalog_events
SELECT event_id, unnest(regexp_extract_all(description, '\w+')) AS word FROM catalog_events
