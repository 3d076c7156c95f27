SELECT b.* EXCLUDE (row_id) REPLACE (if(revision_id IS NULL, close_price, price) AS close_price),
       revision_id
FROM @current_bars b
LEFT JOIN (SELECT * REPLACE (@day(trade_date) AS trade_date) FROM price_revisions)
USING (stock_id, trade_date)
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY revision_id DESC) = 1
