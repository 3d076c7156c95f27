SELECT stock_id, count(*) AS cnt FROM bar_history GROUP BY ALL
