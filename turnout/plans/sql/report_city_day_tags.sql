-- uses: tag_sets
SELECT city, date,
       array_to_string(['####_' || coalesce(city, 'null') || '_' || date]
                       || ['Tag : ' || tag FOR tag IN tags], chr(10)) AS value
FROM tag_sets
