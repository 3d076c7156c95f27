SELECT response_id, request_id, data_id, http_status,
       CASE WHEN http_status IS NULL THEN 'no_reply' WHEN http_status <> 200 THEN 'http_error'
            ELSE 'bad_body' END AS kind,
       if(json_type(document, '$.msg') = 'VARCHAR', document ->> 'msg', body) AS message
FROM @responses LEFT JOIN @requests USING (request_id)
WHERE elements IS NULL
