-- Each response with its body as JSON, and with its data array if it succeeded and has one.
SELECT *,
       CASE WHEN http_status = 200 AND json_type(document, '$.data') = 'ARRAY'
            THEN json_extract(document, '$.data[*]') END AS elements
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END::JSON AS document FROM bar_responses)
