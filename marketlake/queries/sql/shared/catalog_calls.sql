-- Each catalog call with its body as JSON and its products, if it succeeded and has them.
SELECT *,
       CASE WHEN json_type(document, '$.data.courseData.products') = 'ARRAY'
            THEN json_extract(document, '$.data.courseData.products[*]') END AS elements,
       page_id = max(page_id) OVER (PARTITION BY crawl_id, category, page_no) AS is_newest
FROM (
    SELECT * EXCLUDE (body),
           CASE WHEN http_status = 200 AND json_valid(body) THEN body END::JSON AS document
    FROM catalog_pages
)
