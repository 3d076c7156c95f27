SELECT stock_id, trade_date, price
FROM (SELECT * REPLACE (@day(trade_date) AS trade_date) FROM price_revisions)
WHERE length(stock_id) <= 50 AND trade_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY stock_id, trade_date ORDER BY revision_id DESC) = 1
