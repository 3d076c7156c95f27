SELECT category, count(*) AS courses, count(*) FILTER (status = 'PUBLISHED') AS published,
       count(DISTINCT owner_name) AS owners, sum(sold_num)::BIGINT AS sold,
       sum(price * sold_num) AS revenue, median(price) AS median_price,
       sum(average_rating * num_rating) FILTER (num_rating > 0)
       / sum(num_rating) FILTER (num_rating > 0 AND average_rating IS NOT NULL) AS rating
FROM @category_courses
GROUP BY ALL
