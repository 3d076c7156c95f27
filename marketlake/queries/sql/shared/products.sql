-- Every product on every numbered page, typed.
SELECT page_id, crawl_id, page_no, position, fetched_at, is_newest,
       nullif(p ->> '_id', '') AS id,
       category,
       nullif(p ->> 'uniquename', '') AS uniquename,
       nullif(p ->> 'title', '') AS title,
       nullif(p ->> 'status', '') AS status,
       'https://courses.example/courses/' || id AS link,
       @double(p ->> 'price') AS price,
       @double(p ->> 'preOrderedPrice') AS preordered_price,
       @double(p ->> 'averageRating') AS average_rating,
       @integer(p ->> 'numRating') AS num_rating,
       nullif(p ->> '$.owner.name', '') AS owner_name,
       @integer(p ->> 'numSoldTickets') AS sold_num,
       @integer(p ->> 'bookmarkCount') AS bookmark_count,
       nullif(p ->> 'metaDescription', '') AS meta_description,
       nullif(p ->> '$.coverImage.url', '') AS cover_image,
       nullif(p ->> 'incubateTime', '') AS incubate_time,
       nullif(p ->> 'publishTime', '') AS publish_time,
       @double(p ->> 'totalVideoLengthInSeconds') AS video_length
FROM (
    SELECT * EXCLUDE (document, elements),
           unnest(elements) AS p, generate_subscripts(elements, 1) AS position
    FROM @catalog_calls
    WHERE page_no IS NOT NULL
)
