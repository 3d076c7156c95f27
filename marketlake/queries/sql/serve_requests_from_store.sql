SELECT request_id, b.* EXCLUDE (row_id)
FROM @requests JOIN @current_bars b ON stock_id = data_id
WHERE coalesce(trade_date >= start_date, true) AND coalesce(trade_date <= end_date, true)
