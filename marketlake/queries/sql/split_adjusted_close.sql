WITH ratios AS (
    SELECT *, (close_price - spread)
              / lag(close_price) OVER (PARTITION BY stock_id ORDER BY trade_date) AS ratio
    FROM @current_bars
    WHERE close_price > 0
)
SELECT stock_id, trade_date, close_price,
       coalesce(ratio > 0 AND (ratio < 0.6 OR ratio > 1.7), false) AS is_split,
       coalesce(product(if(is_split, ratio, 1)) OVER (
           PARTITION BY stock_id ORDER BY trade_date
           ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
       ), 1) AS factor,
       close_price * factor AS adjusted_close
FROM ratios
