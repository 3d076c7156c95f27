-- Each request that succeeded, with its newest successful response.
SELECT q.*, response_id
FROM @requests q JOIN bar_responses USING (request_id)
WHERE http_status = 200
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY response_id DESC) = 1
