SELECT * EXCLUDE (page_id, crawl_id, page_no, position, fetched_at, is_newest),
       min(fetched_at) OVER (PARTITION BY id) AS first_seen,
       max(fetched_at) OVER (PARTITION BY id) AS last_seen
FROM @products
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY page_id DESC, position DESC) = 1
