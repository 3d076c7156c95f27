-- The crawls whose first call states a usable count and page size.
SELECT crawl_id, category, stated_count, ceil(stated_count / page_size)::BIGINT AS planned_pages
FROM (
    SELECT *, @integer(document ->> '$._metadata.count') AS stated_count,
           @integer(document ->> '$._metadata.limit') AS page_size
    FROM @catalog_calls
    WHERE page_no IS NULL AND is_newest
)
WHERE stated_count >= 0 AND page_size > 0
