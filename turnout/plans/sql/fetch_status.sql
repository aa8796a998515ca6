-- uses: landed_pages, walked_pages
SELECT source, l.fetch_id, l.fetch_key, coalesce(bool_or(w.is_last), false) AS complete,
       count(w.page_no) AS n_pages, coalesce(sum(w.n_records), 0)::BIGINT AS n_records,
       max(w.fetched_at) AS last_at, count(*) FILTER (NOT l.good) AS n_bad
FROM landed_pages l LEFT JOIN walked_pages w USING (source, page_id)
GROUP BY source, l.fetch_id, l.fetch_key
