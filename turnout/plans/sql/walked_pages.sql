-- uses: landed_pages
WITH newest AS (
  SELECT * EXCLUDE (records) FROM landed_pages WHERE good AND page_no >= 0
  QUALIFY row_number() OVER (PARTITION BY source, fetch_id, fetch_key, page_no
                             ORDER BY fetched_at DESC, page_id DESC) = 1
)
SELECT *
FROM newest
WINDOW earlier AS (PARTITION BY source, fetch_id, fetch_key ORDER BY page_no
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY count(*) FILTER (NOT is_last) OVER earlier = page_no
