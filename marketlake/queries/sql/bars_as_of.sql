SELECT k.* EXCLUDE (loaded_at),
       (k.trading_volume, k.trading_money, k.open_price, k.max_price, k.min_price, k.close_price,
        k.spread, k.trading_turnover) IS DISTINCT FROM
       (c.trading_volume, c.trading_money, c.open_price, c.max_price, c.min_price, c.close_price,
        c.spread, c.trading_turnover) AS revised_later
FROM bar_history k JOIN @current_bars c USING (stock_id, trade_date)
WHERE loaded_at <= TIMESTAMP '2025-04-01 00:00:00'
QUALIFY k.row_id = max(k.row_id) OVER (PARTITION BY stock_id, trade_date)
