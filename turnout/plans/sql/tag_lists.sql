-- uses: last_value_per_key
SELECT id AS tags_id,
       CASE WHEN rtrim(value, ',') = '' THEN []
            ELSE string_split(rtrim(value, ','), ',') END AS tags
FROM last_value_per_key
