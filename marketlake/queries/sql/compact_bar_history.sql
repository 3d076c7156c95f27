SELECT * EXCLUDE (loaded_at), count(*) OVER same_key AS writes
FROM bar_history
WHERE stock_id IS NOT NULL AND trade_date IS NOT NULL
WINDOW same_key AS (PARTITION BY stock_id, trade_date)
QUALIFY row_id = max(row_id) OVER same_key
