-- Each stored symbol with its number of rows.
SELECT stock_id, count(*) AS stored_rows FROM bar_history WHERE stock_id IS NOT NULL GROUP BY ALL
