-- The newest sighting of each course in each category.
SELECT *
FROM @products
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY category, id ORDER BY page_id DESC, position DESC) = 1
