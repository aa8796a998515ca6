-- uses: page_records
SELECT page_id, pos, fetch_key AS tag, fetched_at, (record ->> 'id') AS event_id,
       (record ->> 'name') AS name, (record ->> 'description') AS description,
       (record ->> 'attending_count')::INTEGER AS attending_count,
       (record ->> '$.place.location.city') AS city,
       CASE WHEN start SIMILAR TO '\d{4}-\d\d-\d\d' THEN try_strptime(start, '%Y-%m-%d')
            WHEN start SIMILAR TO '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d[+-](0\d|1[0-7])[0-5]\d'
            THEN make_timestamp(epoch_us(try_strptime(start, '%Y-%m-%dT%H:%M:%S%z')))
       END AS start_time
FROM (SELECT *, (record ->> 'start_time') AS start FROM page_records WHERE source = 'search_pages')
