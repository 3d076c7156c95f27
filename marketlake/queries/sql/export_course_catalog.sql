SELECT (row_number() OVER (PARTITION BY crawl_id, category ORDER BY page_no, position))::INTEGER
       AS row_no,
       p.* EXCLUDE (page_id, crawl_id, page_no, position, fetched_at, is_newest)
FROM @products p JOIN @crawl_plans USING (crawl_id, category)
WHERE is_newest AND page_no BETWEEN 1 AND planned_pages
QUALIFY crawl_id = max(crawl_id) OVER (PARTITION BY category)
