SELECT category,
       (row_number() OVER (PARTITION BY category ORDER BY sold_num DESC, id))::INTEGER AS place,
       id, title, owner_name, price, sold_num
FROM @category_courses
WHERE status = 'PUBLISHED' AND sold_num IS NOT NULL
QUALIFY place <= 10
