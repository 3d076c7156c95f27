SELECT * EXCLUDE (received_at, field_count),
       max(received_at) OVER (PARTITION BY stock_id) AS last_received
FROM @pushed_bars
WHERE stock_id IS NOT NULL AND trade_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY stock_id ORDER BY trade_date DESC, record_id DESC) = 1
