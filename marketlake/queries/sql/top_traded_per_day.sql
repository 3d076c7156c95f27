SELECT trade_date,
       (row_number() OVER (PARTITION BY trade_date ORDER BY trading_money DESC, stock_id))::INTEGER
       AS place,
       stock_id, trading_money,
       trading_money / sum(trading_money) OVER (PARTITION BY trade_date) AS day_share
FROM @current_bars
WHERE trading_money > 0
QUALIFY place <= 10
