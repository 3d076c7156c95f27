SELECT *
FROM @complete_rows
QUALIFY trade_date NOT BETWEEN '2025-06-01' AND '2025-06-17'
     OR row_id = max(row_id) OVER (PARTITION BY stock_id, trade_date)
