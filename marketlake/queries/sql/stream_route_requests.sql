SELECT request_id, coalesce(q.market, w.market, 'default') AS market,
       q.* EXCLUDE (request_id, market)
FROM @requests q LEFT JOIN @watched_symbols w ON stock_id = data_id
