SELECT request_id, data_id, count(DISTINCT attempt)::INTEGER AS attempts,
       last(http_status ORDER BY response_id) AS last_status,
       CASE WHEN bool_or(http_status = 200) THEN 'done'
            WHEN attempts = 0 THEN 'waiting'
            WHEN on_failure = 'retry' AND attempts >= 4 THEN 'dead'
            WHEN on_failure IN ('retry', 'requeue') THEN 'retry'
            ELSE 'dropped' END AS state
FROM @requests LEFT JOIN bar_responses USING (request_id)
GROUP BY request_id, data_id, on_failure
