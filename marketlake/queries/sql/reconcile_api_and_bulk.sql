SELECT stock_id, trade_date,
       CASE WHEN bulk_close IS NULL THEN 'only_stored' WHEN row_id IS NULL THEN 'only_bulk'
            WHEN unequal = 0 THEN 'equal' ELSE 'differs' END AS verdict,
       CASE WHEN verdict IN ('equal', 'differs') THEN unequal END AS differing,
       stored_close, bulk_close
FROM (
    SELECT stock_id, trade_date, row_id, s.close_price AS stored_close, b.close_price AS bulk_close,
           list_sum([s.trading_volume IS DISTINCT FROM b.trading_volume,
                     s.trading_money IS DISTINCT FROM b.trading_money,
                     s.open_price IS DISTINCT FROM b.open_price,
                     s.max_price IS DISTINCT FROM b.max_price,
                     s.min_price IS DISTINCT FROM b.min_price,
                     s.close_price IS DISTINCT FROM b.close_price,
                     s.spread IS DISTINCT FROM b.spread,
                     s.trading_turnover IS DISTINCT FROM b.trading_turnover])::INTEGER AS unequal
    FROM @current_bars s FULL JOIN @bulk_bars b USING (stock_id, trade_date)
)
