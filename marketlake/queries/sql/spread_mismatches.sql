WITH paired AS (
    SELECT stock_id, trade_date, lag(trade_date) OVER in_order AS previous_date,
           lag(close_price) OVER in_order AS previous_close, close_price, spread
    FROM @current_bars
    WHERE close_price > 0
    WINDOW in_order AS (PARTITION BY stock_id ORDER BY trade_date)
), mismatched AS (
    SELECT *, (
        SELECT count(*)::INTEGER FROM trading_days t
        WHERE t.trade_date > p.previous_date AND t.trade_date < p.trade_date
    ) AS skipped_days
    FROM paired p
    WHERE abs(close_price - previous_close - spread) > 0.005
)
SELECT *,
       CASE WHEN skipped_days > 0 THEN 'gap' WHEN spread = 0 THEN 'zero_spread' ELSE 'other' END
       AS cause
FROM mismatched
