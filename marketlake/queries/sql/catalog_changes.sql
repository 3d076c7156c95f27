WITH courses AS (
    SELECT *, dense_rank() OVER (PARTITION BY category ORDER BY crawl_id) AS turn
    FROM @products
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY category, crawl_id, id ORDER BY page_id DESC, position DESC
    ) = 1
)
SELECT category, later.crawl_id, id,
       CASE WHEN o.crawl_id IS NULL THEN 'added'
            WHEN n.crawl_id IS NULL THEN 'removed'
            WHEN (o.price, o.status, o.sold_num) IS DISTINCT FROM (n.price, n.status, n.sold_num)
            THEN 'changed' END AS change,
       o.price AS old_price, n.price AS new_price, o.status AS old_status, n.status AS new_status,
       o.sold_num AS old_sold_num, n.sold_num AS new_sold_num
FROM (SELECT * REPLACE (turn + 1 AS turn) FROM courses) o
FULL JOIN courses n USING (category, turn, id)
JOIN (SELECT DISTINCT category, turn, crawl_id FROM courses WHERE turn > 1) later
USING (category, turn)
WHERE change IS NOT NULL
