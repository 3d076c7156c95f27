SELECT request_id, data_id, if(on_failure = 'retry', 'dead', 'dropped') AS state,
       count(DISTINCT attempt)::INTEGER AS attempts,
       last(http_status ORDER BY response_id) AS last_status,
       last(fetched_at ORDER BY response_id) AS last_fetched_at
FROM @requests JOIN bar_responses USING (request_id)
WHERE on_failure IS DISTINCT FROM 'requeue'
GROUP BY request_id, data_id, on_failure
HAVING count(*) FILTER (http_status = 200) = 0 AND (state = 'dropped' OR attempts >= 4)
