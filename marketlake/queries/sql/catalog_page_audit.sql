WITH counted AS (
    SELECT p.crawl_id, p.category, stated_count, planned_pages,
           count(elements) AS good_pages,
           planned_pages - count(page_id) AS missing_pages,
           count(page_id) - count(elements) AS failed_pages,
           coalesce(sum(len(elements)), 0)::BIGINT AS products,
           len(list_distinct(flatten(list([nullif(e ->> '_id', '') FOR e IN elements]))))
           AS distinct_ids
    FROM @crawl_plans p
    LEFT JOIN (FROM @catalog_calls WHERE is_newest) c
      ON c.crawl_id = p.crawl_id AND c.category = p.category
     AND page_no BETWEEN 1 AND planned_pages
    GROUP BY p.crawl_id, p.category, stated_count, planned_pages
)
SELECT *, coalesce(good_pages = planned_pages AND distinct_ids = stated_count, false) AS complete
FROM (SELECT DISTINCT crawl_id, category FROM catalog_pages)
LEFT JOIN counted USING (crawl_id, category)
