-- uses: catalog_events
SELECT event_id, name, description, coalesce(attending_count, 0) AS attending_count,
       coalesce(city, 'Unknown') AS city,
       coalesce(strftime(start_time, '%Y-%m-%d'), '2000-01-01') AS date
FROM catalog_events
