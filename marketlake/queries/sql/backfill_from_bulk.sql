SELECT * EXCLUDE (row_id), 'api' AS source FROM @current_bars
UNION ALL
SELECT *, 'bulk' FROM @bulk_bars ANTI JOIN bar_history USING (stock_id, trade_date)
