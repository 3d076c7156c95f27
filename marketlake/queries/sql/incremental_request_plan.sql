WITH reached AS (
    SELECT w.stock_id, w.market, max(h.trade_date) AS last_stored
    FROM @watched_symbols w
    LEFT JOIN (FROM bar_history WHERE trade_date BETWEEN '2024-01-01' AND '2025-06-17') h
    USING (stock_id)
    GROUP BY ALL
)
SELECT stock_id AS data_id, market, last_stored, count(*)::INTEGER AS days_behind,
       min(trade_date) AS start_date, DATE '2025-06-17' AS end_date
FROM reached
JOIN trading_days
  ON trade_date BETWEEN coalesce(last_stored + 1, DATE '2024-01-01') AND DATE '2025-06-17'
GROUP BY ALL
