SELECT DISTINCT event_id, name, description, attending_count, place.location.city AS city,
       make_timestamp(epoch_us(start_time)) AS start_time
FROM event_catalog
