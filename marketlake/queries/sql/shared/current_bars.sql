-- The last write of each symbol and day.
SELECT * EXCLUDE (loaded_at)
FROM bar_history
WHERE stock_id IS NOT NULL AND trade_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY stock_id, trade_date ORDER BY row_id DESC) = 1
