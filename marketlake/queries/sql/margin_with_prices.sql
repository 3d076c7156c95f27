SELECT m.stock_id, m.trade_date, margin_balance, short_balance, b.trade_date AS price_date,
       close_price, margin_balance::DOUBLE * 1000 * close_price AS margin_value,
       CASE WHEN margin_balance > 0 THEN short_balance / margin_balance END AS short_ratio
FROM @margin_rows m
ASOF LEFT JOIN (FROM @current_bars WHERE close_price > 0) b
  ON m.stock_id = b.stock_id AND m.trade_date >= b.trade_date
