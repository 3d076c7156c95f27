SELECT request_id, data_id, coalesce(market, 'default') AS market,
       http_status IS NOT NULL AS replied, http_status, body
FROM @requests LEFT JOIN bar_responses USING (request_id)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY response_id) = 1
