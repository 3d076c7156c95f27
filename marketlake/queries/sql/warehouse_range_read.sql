SELECT * EXCLUDE (row_id)
FROM @complete_rows
WHERE trade_date BETWEEN '2025-01-01' AND '2025-03-31'
