WITH slot AS (
    SELECT time_bucket(INTERVAL 12 HOUR, max(sent_at), TIMESTAMP '2000-01-01 04:00:00')
    FROM bar_requests
)
SELECT stock_id AS data_id, (FROM slot) AS slot_start, market, 'TaiwanStockPrice' AS dataset,
       DATE '2024-01-01' AS start_date, DATE '2025-06-17' AS end_date
FROM @watched_symbols w
WHERE (FROM slot) IS NOT NULL
  AND NOT EXISTS (FROM bar_requests q WHERE q.data_id = w.stock_id AND sent_at >= (FROM slot))
