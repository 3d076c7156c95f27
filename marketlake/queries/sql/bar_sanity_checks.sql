SELECT stock_id, trade_date, rule, row_id
FROM (
    SELECT *, unnest([
        CASE WHEN list_count([trading_volume, trading_money, open_price, max_price, min_price,
                              close_price, spread, trading_turnover]) < 8 THEN 'missing_value' END,
        CASE WHEN trading_volume < 0 OR trading_money < 0 OR open_price < 0 OR max_price < 0
               OR min_price < 0 OR close_price < 0 OR trading_turnover < 0 THEN 'negative' END,
        CASE WHEN min_price > max_price OR open_price < min_price OR open_price > max_price
               OR close_price < min_price OR close_price > max_price THEN 'price_order' END,
        CASE WHEN trading_volume > 0 AND (trading_money / trading_volume < 0.99 * min_price
               OR trading_money / trading_volume > 1.01 * max_price) THEN 'average_outside' END,
        CASE WHEN closed THEN 'closed_day' END
    ]) AS rule
    FROM (SELECT *, trade_date NOT IN (FROM trading_days) AS closed FROM @current_bars)
)
WHERE rule IS NOT NULL
