SELECT (row_number() OVER (PARTITION BY stock_id ORDER BY trade_date))::INTEGER AS row_no,
       * EXCLUDE (row_id)
FROM @current_bars
WHERE stock_id <> ''
