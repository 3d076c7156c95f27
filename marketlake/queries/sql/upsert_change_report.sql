SELECT stock_id, trade_date, record_id,
       CASE WHEN row_id IS NULL THEN 'insert' WHEN unequal = '' THEN 'unchanged' ELSE 'update' END
       AS action,
       CASE WHEN action = 'update' THEN unequal END AS changed_columns
FROM (
    SELECT stock_id, trade_date, record_id, row_id, concat_ws(',',
        if(s.trading_volume IS DISTINCT FROM p.trading_volume, 'trading_volume', NULL),
        if(s.trading_money IS DISTINCT FROM p.trading_money, 'trading_money', NULL),
        if(s.open_price IS DISTINCT FROM p.open_price, 'open_price', NULL),
        if(s.max_price IS DISTINCT FROM p.max_price, 'max_price', NULL),
        if(s.min_price IS DISTINCT FROM p.min_price, 'min_price', NULL),
        if(s.close_price IS DISTINCT FROM p.close_price, 'close_price', NULL),
        if(s.spread IS DISTINCT FROM p.spread, 'spread', NULL),
        if(s.trading_turnover IS DISTINCT FROM p.trading_turnover, 'trading_turnover', NULL)
    ) AS unequal
    FROM @pushed_bars p LEFT JOIN @current_bars s USING (stock_id, trade_date)
    WHERE stock_id IS NOT NULL AND trade_date IS NOT NULL
    QUALIFY record_id = max(record_id) OVER (PARTITION BY stock_id, trade_date)
)
